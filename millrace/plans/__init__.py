"""Jobs defined in YAML instead of code."""

from millrace.plans.drafts import draft_fields, infer_fields
from millrace.plans.preview import compare_settings
from millrace.plans.settings import (
    JobSettings,
    SettingsError,
    load_settings,
    parse_settings,
)
from millrace.plans.steps import apply_steps, check_steps

__all__ = [
    "JobSettings",
    "SettingsError",
    "apply_steps",
    "check_steps",
    "compare_settings",
    "draft_fields",
    "infer_fields",
    "load_settings",
    "parse_settings",
]
