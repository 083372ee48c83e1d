"""Detect credentials in text using regex rules and proximity matching.

A credential has up to three parts: an identifier, a secret and the endpoint they apply to.
*Strong* matches are conclusive on their own and are always reported. A *weak* match, such as a
username or forty characters of base64, is common in harmless text. It is reported only if an
interval join finds a complementary part nearby in the same paragraph.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hayloft.llm.expressions import let, pack_row, unpack_row, text_or_empty
from hayloft.operators.skew import get_shuffle_partitions
from hayloft.scratch import Workspace, materialize


class SecretRule(NamedTuple):
    """A detection rule. Leftmost, non-overlapping `pattern` matches count if they match `test`."""

    name: str
    is_secret: bool
    is_weak: bool
    pattern: str
    test: str = ""


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_SECRET_ASSIGNMENT_PATTERN = (
    rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}"
)
_PASS_KEYS = "pwd|pass|pin|secret_?key"
_USER_KEYS = "user(?:name|_?id)?|login|account|client_?id|access_?key(?:_?id)?"
_HOST_KEYS = "host(?:name)?|server|endpoint"

SECRET_RULES = (
    SecretRule(
        "assign",
        True,
        False,
        rf"{_SECRET_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        rf"^{_SECRET_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6}}",
    ),
    SecretRule("access", False, False, r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", True, False, r"[0-9a-f]{24,}"),
    SecretRule(
        "opaque",
        True,
        True,
        r"[A-Za-z0-9+/_-]{32,}=*",
        r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    SecretRule(
        "pass",
        True,
        True,
        rf"(?i)(?<![a-z])(?:{_PASS_KEYS}){_ASSIGNMENT_PATTERN}[^\s\"',;]{{4,}}",
    ),
    SecretRule(
        "user",
        False,
        True,
        rf"(?i)(?<![a-z])(?:{_USER_KEYS}){_ASSIGNMENT_PATTERN}[\w.@+-]{{3,}}",
    ),
    SecretRule(
        "host",
        False,
        True,
        rf"(?i)(?<![a-z])(?:{_HOST_KEYS}){_ASSIGNMENT_PATTERN}[\w.:/-]{{3,}}",
    ),
    SecretRule("url", False, True, r"(?<![a-z])[a-z]{2,12}://[^\s/\"'<>]+"),
)
REDACTION_MARKER = "[REDACTED]"

# A text with no secret and no strong match has no findings. The prefilter is a faster, more
# permissive version of the finding pattern.
_PREFILTER_PATTERN = r"[:=]|AKIA|[A-Za-z0-9+/_-]{24}"
_FINDING_PATTERN = "|".join(
    f"(?:{rule.pattern})" for rule in SECRET_RULES if rule.is_secret or not rule.is_weak
)
_PARAGRAPH_BREAK = r"\n[ \t\r]*\n"
_PARAGRAPH_BREAK_RANK = len(SECRET_RULES)


def with_secret_spans(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Add `secret_spans`: each finding's `kind`, `start` and `end`, and whether it is `linked`.

    Offsets are in code points and `end` is exclusive; `start_byte` and `end_byte` are the UTF-8
    equivalents. A span covers the full match, including an assignment's key. Spans are sorted by
    start, then by `SECRET_RULES` order. Two matches are linked if exactly one is a secret and they
    are at most `reach` characters apart in the same paragraph. Null text has no spans. Document
    ids do not affect the result.

    Documents without a secret are never shuffled. Duplicate texts that contain one are salted by
    their other columns to avoid skew when the spans are joined back.
    """
    is_candidate = text_or_empty().rlike(_PREFILTER_PATTERN) & text_or_empty().rlike(
        _FINDING_PATTERN
    )
    salt = F.pmod(F.xxhash64(F.to_json("row")), F.lit(get_shuffle_partitions(docs)))
    candidates = materialize(
        docs.filter(is_candidate)
        .select(pack_row(), F.unhex(F.sha2("text", 256)).alias("digest"))
        .withColumn("salt", salt)
    )
    with Workspace(docs.sparkSession) as workspace:
        matches = workspace.keep(_parts(candidates.select("digest", "row.text")))
        salts = candidates.select("digest", "salt").distinct()
        spans = materialize(_collect_spans(matches, reach).join(salts, "digest"))
    scanned_docs = candidates.join(spans, ["digest", "salt"], "left")
    clean_docs = docs.filter(~is_candidate).select(pack_row())
    return scanned_docs.unionByName(clean_docs, allowMissingColumns=True).select(
        *unpack_row(docs, ["secret_spans"]),
        F.coalesce("spans", F.array()).alias("secret_spans"),
    )


def redact_secrets(
    docs: DataFrame, marker: str = REDACTION_MARKER, reach: int = 256
) -> DataFrame:
    """Replace each group of overlapping secret spans with `marker`. Null text stays null."""
    with_spans = with_secret_spans(
        docs.select(F.struct("*").alias("original"), "text"), reach
    )
    spans = F.col("secret_spans")

    def redact_text(text_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(text_bytes, start + 1, end - start).cast("string")

        group_starts = F.filter(
            spans, lambda span: span["start_byte"] >= span["covered_bytes"]
        )
        gaps = F.transform(
            group_starts,
            lambda span: slice_text(span["covered_bytes"], span["start_byte"]),
        )
        suffix = slice_text(F.array_max(spans["end_byte"]), F.length(text_bytes))
        return F.array_join(F.array_append(gaps, suffix), marker)

    # Slicing bytes takes constant time, whereas slicing a string scans it from the start.
    text = F.when(F.size(spans) > 0, let(F.col("text").cast("binary"), redact_text))
    redacted = F.col("original").withField("text", text.otherwise(F.col("text")))
    return with_spans.select(redacted.alias("redacted")).select("redacted.*")


def _parts(texts: DataFrame) -> DataFrame:
    """Extract candidate credential parts per `digest`, with offsets and paragraph (`scope`)."""
    patterns = [*(rule.pattern for rule in SECRET_RULES), _PARAGRAPH_BREAK]
    validation_patterns = [*(rule.test for rule in SECRET_RULES), ""]
    matches = [
        _match_and_gap_lengths(rank, *pair)
        for rank, pair in enumerate(zip(patterns, validation_patterns))
    ]
    match_lengths = texts.select(
        "digest", F.inline_outer(F.concat(*matches))
    ).distinct()
    rule_window = Window.partitionBy("digest", "rank").orderBy("number")
    text_window = Window.partitionBy("digest").orderBy("start")
    end = F.sum(F.col("gap") + F.col("length")).over(rule_window).cast("int")
    end_byte = F.sum(F.col("gap_bytes") + F.col("bytes")).over(rule_window).cast("int")
    return (
        match_lengths.repartition("digest")
        .withColumns({"end": end, "end_byte": end_byte})
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("start_byte", F.col("end_byte") - F.col("bytes"))
        .withColumn(
            "scope",
            F.count_if(F.col("rank") == _PARAGRAPH_BREAK_RANK).over(text_window),
        )
        .filter(F.col("counts") & (F.col("rank") != _PARAGRAPH_BREAK_RANK))
        .select("digest", "scope", "rank", "start", "end", "start_byte", "end_byte")
    )


def _match_and_gap_lengths(rank: int, pattern: str, validation_pattern: str) -> Column:
    """Return the lengths of each match and its preceding gap. Their running sums give offsets."""
    matches = F.regexp_extract_all("text", F.lit(pattern), 0).alias("match")
    pairs = F.arrays_zip(F.split("text", pattern).alias("gap"), matches)
    return F.transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()),
        lambda pair, index: F.struct(
            F.lit(rank).alias("rank"),
            index.alias("number"),
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["match"]).alias("length"),
            F.octet_length(pair["gap"]).alias("gap_bytes"),
            F.octet_length(pair["match"]).alias("bytes"),
            pair["match"].rlike(validation_pattern).alias("counts"),
        ),
    )


def _find_linked_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Find the matches that have a complementary match within `reach` characters.

    The interval join runs as an equi-join on fixed-size offset bins, so each match is compared
    only with nearby ones, regardless of how many a paragraph contains.
    """
    bin_size = max(reach, 64)

    def explode_bins(margin: int) -> DataFrame:
        padded_start = F.col("start") - margin
        padded_end = F.col("end") + margin
        bins = F.sequence(
            F.floor(padded_start / bin_size), F.floor(padded_end / bin_size)
        )
        return matches.select(
            "*",
            F.explode(bins).alias("stretch"),
            _rule_attribute("is_secret").alias("is_secret"),
        )

    complements = explode_bins(0).select(
        "digest",
        "scope",
        "stretch",
        (~F.col("is_secret")).alias("is_secret"),
        F.col("start").alias("other_start"),
        F.col("end").alias("other_end"),
    )
    distance = F.greatest(
        F.col("other_start") - F.col("end"), F.col("start") - F.col("other_end")
    )
    return (
        explode_bins(reach)
        .join(complements, ["digest", "scope", "stretch", "is_secret"])
        .filter(distance.between(0, reach))
        .select("digest", "rank", "start", F.lit(True).alias("linked"))
        .distinct()
    )


def _collect_spans(matches: DataFrame, reach: int) -> DataFrame:
    """Collect each text's `spans`. `covered_bytes` is the maximum `end_byte` of preceding spans."""
    span_window = Window.partitionBy("digest").orderBy("start", "rank")
    covered_bytes = F.max("end_byte").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct(
        _rule_attribute("name").alias("kind"),
        "start",
        "end",
        F.col("linked").isNotNull().alias("linked"),
        "start_byte",
        "end_byte",
        F.zeroifnull(covered_bytes).alias("covered_bytes"),
    )
    return (
        matches.join(
            _find_linked_matches(matches, reach), ["digest", "rank", "start"], "left"
        )
        .filter(F.col("linked") | ~_rule_attribute("is_weak"))
        .select("digest", F.struct("start", "rank", span.alias("span")).alias("entry"))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list("entry"))["span"].alias("spans"))
    )


def _rule_attribute(field: str) -> Column:
    return F.get(F.lit([getattr(rule, field) for rule in SECRET_RULES]), "rank")
