"""Personal data (PII) detection by bootstrapped contextual extraction (Brin, 1998; Agichtein and Gravano, 2000).

Email addresses, IP addresses, card numbers and phone numbers are matched by regex and used as seeds.
The words around each mention are its context patterns, which gives a bipartite graph of patterns and
distinct values. Scores propagate iteratively over that graph: a pattern is scored by the values it occurs
with, and a value by its patterns. A token with digits that matches no seed format, such as a customer
or passport number, is labelled an `identifier` wherever it occurs in a trusted pattern.

Only built-in Spark expressions are used. The corpus is scanned once, and only mentions are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    forall,
    inline,
    left,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from millrace.functions.literals import sql_name
from millrace.llm.lookups import prepare_lookup, deduplicate_by_key
from millrace.session import materialize

DISCOVERED = "identifier"
_SPAN_LIST = "array<struct<kind: string, start: long, end: long>>"
_CONTEXT_CHARS = 48


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    digits = reverse(split(_extract_digits(value), "")).cast("array<int>")
    weighted = transform(digits, lambda digit, i: digit * (1 + i % 2))
    luhn_sum = aggregate(
        weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )
    return when(
        length(_extract_digits(value)).between(13, 19), luhn_sum % 10 == 0
    ).otherwise(False)


@dataclass(frozen=True)
class _PiiPattern:
    """A regex and its match validator. Possessive quantifiers and lookbehinds keep matching linear on any text."""

    regex: str
    valid: Callable[[Column], Column]


_PII_PATTERNS = {
    "email": _PiiPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    "ip": _PiiPattern(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": _PiiPattern(r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": _PiiPattern(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
    DISCOVERED: _PiiPattern(
        r"(?<![\w-])[A-Za-z_-]*+[0-9](?:[./-]?\w)*+",
        lambda value: (length(value) >= 6) & (length(_extract_digits(value)) >= 2),
    ),
}
KINDS = tuple(_PII_PATTERNS)
SEED_KINDS = KINDS[:-1]


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating confidence scores from the seeds.

    Attributes:
        passes: Number of pattern scoring passes. From the second pass on, discovered values also add support.
        least_support: Minimum support of a trusted pattern: the summed scores of its distinct values. A seed scores 1.
        least_confidence: Minimum confidence of a trusted pattern: support / (number of distinct values + 1).
    """

    passes: int = 3
    least_support: float = 3
    least_confidence: float = 0.7


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return one row per PII span: `doc_id`, `kind`, `start`, `end` and `confidence`, which is 1 for seeds.

    Offsets are zero-based code points, and `end` is exclusive. The seeds of each kind are its leftmost
    non-overlapping matches; substrings of a match that fails validation are not retried. Seeds of
    different kinds may overlap, but no identifier overlaps a seed. Null and empty texts have no spans.
    Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.
    """
    return _detect_spans(deduplicate_by_key(docs.select("doc_id", "text")), config)


def _detect_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    mentions = materialize(_extract_mentions(docs))
    seeds = mentions.where("seed").select(
        "doc_id", "kind", "start", "end", lit(1.0).alias("confidence")
    )
    candidates = mentions.where("NOT seed").withColumn("pattern", explode("patterns"))
    matched = candidates.join(_learn_trusted_patterns(mentions, config), "pattern")
    discovered = matched.groupBy("doc_id", "kind", "start", "end").agg(
        F.max("confidence").alias("confidence")
    )
    return seeds.union(discovered)


def spans_by_document(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each `doc_id` with its `spans`, sorted in `KINDS` order and then by start offset."""
    rank = array_position(lit(list(KINDS)), col("kind")).alias("rank")
    sorted_spans = sort_array(
        collect_list(struct(rank, struct("kind", "start", "end").alias("span")))
    )["span"]
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    doc_spans = (
        _detect_spans(docs, config).groupBy("doc_id").agg(sorted_spans.alias("spans"))
    )
    spans = coalesce("spans", array().cast(_SPAN_LIST))
    return (
        docs.select("doc_id")
        .join(doc_spans, "doc_id", "left")
        .select("doc_id", spans.alias("spans"))
    )


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans use the first span's placeholder. Null texts, texts without spans and other columns are unchanged.
    Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.
    """
    span_window = Window.partitionBy("doc_id").orderBy("start", desc("end"), "kind")
    preceding_rows = span_window.rowsBetween(Window.unboundedPreceding, -1)
    docs = deduplicate_by_key(docs)
    spans = _detect_spans(docs, config).withColumn(
        "clear", coalesce(F.max("end").over(preceding_rows), lit(0))
    )
    placeholder = concat(lit("<"), upper("kind"), lit(">")).alias("mark")
    edit = when(col("start") >= col("clear"), struct("clear", "start", placeholder))
    edits = spans.groupBy("doc_id").agg(
        sort_array(collect_list(edit)).alias("edits"), F.max("end").alias("tail")
    )
    edits = materialize(edits)

    def apply_edits(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, (start + 1).cast("int"), (end - start).cast("int")),
                "",
            )

        parts = transform(
            edits["edits"],
            lambda e: concat(slice_text(e["clear"], e["start"]), e["mark"]),
        )
        return concat(
            array_join(parts, ""), slice_text(edits["tail"], size(characters))
        )

    # Split the text into characters once; slicing the string directly would rescan it from the start for each span.
    redacted = transform(array(split(docs["text"], "")), apply_edits)[0]
    text = when(edits["edits"].isNull(), docs["text"]).otherwise(redacted).alias("text")
    joined = docs.join(edits, docs["doc_id"] == edits["doc_id"], "left")
    return joined.select(
        *(text if name == "text" else docs[sql_name(name)] for name in docs.columns)
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract all seeds and candidate identifiers, with their offsets, hashed `value` and context `patterns`."""
    # Prefilter: every regex requires a digit or an at sign, which most texts lack.
    texts = docs.select("doc_id", "text").where(col("text").rlike("[0-9@]"))
    match_structs = (
        struct(
            lit(kind).alias("kind"),
            regexp_extract_all("text", lit(rule.regex), 0).alias("value"),
            split("text", rule.regex).alias("before"),
        )
        for kind, rule in _PII_PATTERNS.items()
    )
    matches_by_kind = texts.select("doc_id", inline(array(*match_structs))).where(
        size("value") > 0
    )
    matches_by_kind = matches_by_kind.withColumn(
        "after", F.slice("before", 2, size("value"))
    )
    matches = matches_by_kind.select(
        "doc_id", "kind", posexplode(arrays_zip("value", "before", "after"))
    )
    value = col("col.value")
    before = col("col.before")
    after = col("col.after")
    is_valid = coalesce(
        *(
            when(col("kind") == kind, rule.valid(value))
            for kind, rule in _PII_PATTERNS.items()
        )
    )
    matches = matches.where(value.isNotNull()).select(
        "doc_id",
        "kind",
        "pos",
        (col("kind") != DISCOVERED).alias("seed"),
        is_valid.alias("valid"),
        length(before).alias("gap"),
        length(value).alias("length"),
        xxhash64(value).alias("value"),
        _hash_context_patterns(before, after).alias("patterns"),
    )

    # Spark has no function for the offsets of all matches, so use a running sum of match and gap lengths.
    doc_window = Window.partitionBy("doc_id")
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("doc_id", "kind").orderBy("pos")
    )
    spans = matches.repartition("doc_id").withColumn("end", end).where("valid")
    spans = spans.withColumn("start", col("end") - col("length"))
    max_seed_end = F.max(when(col("seed"), col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(when(col("seed"), col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = coalesce(
        (max_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    mentions = spans.withColumn("touches_seed", overlaps_seed).where(
        "seed OR NOT touches_seed"
    )
    return mentions.select(
        "doc_id", "kind", "seed", "start", "end", "value", "patterns"
    )


def _hash_context_patterns(before: Column, after: Column) -> Column:
    """Hash a mention's contexts: the previous word, the previous two words, and the words on both sides."""
    before, after = lower(right(before, lit(_CONTEXT_CHARS))), lower(
        left(after, lit(_CONTEXT_CHARS))
    )
    second_last, last, following = (
        nullif(regexp_extract(side, regex, 1), lit(""))
        for side, regex in (
            (before, r"(\pL++)\PL++\pL++\PL{0,4}\z"),
            (before, r"(\pL++)\PL{0,4}\z"),
            (after, r"^\PL{0,4}(\pL+)"),
        )
    )
    slot, space = lit(" _ "), lit(" ")
    contexts = array(
        concat(last, slot),
        concat(second_last, space, last, slot),
        concat(last, slot, following),
    )
    return transform(array_compact(contexts), lambda context: xxhash64(context))


def _learn_trusted_patterns(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return each trusted `pattern` with its `confidence`. Duplicate values count once per pattern."""
    edges = mentions.select(
        explode("patterns").alias("pattern"), "value", "seed"
    ).distinct()
    edges = materialize(edges)
    stats = materialize(
        edges.groupBy("pattern").agg(
            count("*").alias("values"), count_if("seed").alias("seeds")
        )
    )
    candidate_edges = edges.where("NOT seed").select("pattern", "value")

    def get_trusted(support: Column, patterns: DataFrame) -> DataFrame:
        confidence = support / (col("values") + 1)
        is_trusted = (support >= config.least_support) & (
            confidence >= config.least_confidence
        )
        return prepare_lookup(
            patterns.where(is_trusted).select(
                "pattern", confidence.cast("double").alias("confidence")
            )
        )

    trusted = get_trusted(col("seeds"), stats)
    for _ in range(config.passes - 1):
        # Decimal sums are order-independent, which keeps task retries deterministic.
        max_confidence = F.max("confidence").cast("decimal(7,6)").alias("score")
        value_scores = prepare_lookup(
            candidate_edges.join(trusted, "pattern")
            .groupBy("value")
            .agg(max_confidence)
        )
        totals = (
            candidate_edges.join(value_scores, "value")
            .groupBy("pattern")
            .agg(F.sum("score").alias("vouched"))
        )
        trusted = get_trusted(
            col("seeds") + coalesce("vouched", lit(0)),
            stats.join(totals, "pattern", "left"),
        )
    return trusted
