"""Quality rules: counts of repetition, and how far a text's statistics are from its language's.

A document's histograms of character classes and of common words are compared with those of all
prose in its language by the Jensen-Shannon distance. Shouting, symbol noise, menus and word lists
are far from prose in one of the two. Everything is computed within the row, so text is never
shuffled.
"""

import json
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hayloft.llm.expressions import array_sum, let, split_on_whitespace, text_or_empty
from hayloft.scratch import Workspace

SYMBOLS = r"#*$%&|<>"
# Two more classes are implied: letters that are not capitals, and everything else.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{N}", r".,;:", r"!?", SYMBOLS)
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# Removing these first leaves little for the slower Unicode patterns to read.
_COMMON_CHARS_PATTERN = r"[a-z \t-\r]+"


class QualityThresholds(NamedTuple):
    """What a document must keep to. A distance is not judged on less text than its guard."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.3
    max_word_distance: float = 0.19
    guard_characters: int = 200
    guard_words: int = 50


class LanguageProfile(NamedTuple):
    """A language's histograms. The last word count is that of all words that are not common."""

    lang: str
    common_words: list[str]
    word_counts: list[int]
    character_counts: list[int]


def fit_language_profiles(
    docs: DataFrame,
    common_words: int = 8,
    min_words: int = 2000,
    max_languages: int = 500,
    min_plain_share: float = 0.85,
) -> list[LanguageProfile]:
    """The histograms of each `lang` over all of its prose.

    Noise would pull the references towards itself, so a document counts only if white space and
    letters other than capitals make up `min_plain_share` of it. Languages of at least `min_words`
    words get a reference, and of those the `max_languages` largest.
    """
    marks = F.regexp_replace(
        F.regexp_replace("text", _COMMON_CHARS_PATTERN, ""), f"[{_PLAIN_LETTERS}]+", ""
    )
    is_prose = F.length(marks) <= (1 - min_plain_share) * F.length("text")
    prose = docs.filter(F.col("lang").isNotNull() & is_prose)
    words = prose.select(
        "lang", F.explode(split_on_whitespace(text_or_empty())).alias("word")
    )
    with Workspace(docs.sparkSession) as work:
        counts = work.keep(words.groupBy("lang", "word").count())
        classes = _character_counts(F.col("word"), F.length("word"))
        width = len(CHARACTER_CLASSES) + 2
        sums = [
            F.sum(F.col("classes")[index] * F.col("count")) for index in range(width)
        ]
        totals = (
            counts.select("lang", "count", F.explode(F.array(classes)).alias("classes"))
            .groupBy("lang")
            .agg(F.sum("count").alias("words"), F.array(*sums).alias("characters"))
            .filter(F.col("words") >= min_words)
        )
        place = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("count"), "word")
        )
        common = (
            counts.filter(
                (F.col("count") > 1) & F.col("word").rlike(r"^[\p{L}\p{M}]+$")
            )
            .withColumn("place", place)
            .filter(F.col("place") <= common_words)
            .groupBy("lang")
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "word", "count"))).alias(
                    "common"
                )
            )
        )
        largest = totals.join(common, "lang", "left").orderBy(F.desc("words"), "lang")
        rows = largest.limit(max_languages).collect()
    references = []
    for row in rows:
        found = {word: count for _, word, count in row["common"] or []}
        word_counts = [*found.values(), row["words"] - sum(found.values())]
        references.append(
            LanguageProfile(row["lang"], list(found), word_counts, row["characters"])
        )
    return references


def with_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageProfile],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add a document's measures and the verdicts `base_failed` and `kept`.

    - `n_words`, `word_chars`: runs between ASCII white space, and their code points;
    - `n_symbols`: characters among `SYMBOLS`;
    - `n_dup_lines`: lines with a word that repeat an earlier line;
    - `n_repeat_words`: words in a run of three that occurs more than once;
    - `character_distance`, `word_distance`: from 0 to 1, after allowing for the distance that a
      sample of this size has by chance. They are null below their guard.

    `base_failed` marks texts that are too short or too repetitive, as null and empty ones are.
    The others are `kept` unless a distance is too large. A document whose `lang` is null or has no
    reference is measured against the nearest one; without any, the distances are null.
    """
    text = text_or_empty()

    def measures(words: Column, word_chars: Column, characters: Column) -> Column:
        candidates = _candidate_profiles(references)

        def word_distance(reference: Column) -> Column:
            counts = _word_counts(words, reference["common_words"])
            return _jensen_shannon_distance(counts, reference["word_counts"])

        by_characters = F.transform(
            candidates,
            lambda reference: _jensen_shannon_distance(
                characters, reference["character_counts"]
            ),
        )
        by_words = F.transform(candidates, word_distance)
        return _struct(
            n_words=F.size(words).cast("long"),
            word_chars=word_chars.cast("long"),
            n_symbols=characters[CHARACTER_CLASSES.index(SYMBOLS)],
            n_dup_lines=_count_duplicate_lines(text).cast("long"),
            n_repeat_words=_count_repeated_trigram_words(words).cast("long"),
            character_distance=F.when(
                word_chars >= limits.guard_characters, F.array_min(by_characters)
            ),
            word_distance=F.when(
                F.size(words) >= limits.guard_words, F.array_min(by_words)
            ),
        )

    def from_words(words: Column) -> Column:
        return let(
            F.length(F.array_join(words, "")),
            lambda size: let(
                _character_counts(text, size), lambda c: measures(words, size, c)
            ),
        )

    # A generator is evaluated once, however often later steps mention its fields.
    measured = docs.withColumn(
        "kept", F.explode(F.array(let(split_on_whitespace(text), from_words)))
    )
    found = {
        name: F.col("kept")[name] for name in measured.schema["kept"].dataType.names
    }
    failed = (found["n_words"] < limits.min_words) | (
        100 * found["n_repeat_words"] > limits.max_repeat_percent * found["n_words"]
    )
    diverges = (found["character_distance"] > limits.max_character_distance) | (
        found["word_distance"] > limits.max_word_distance
    )
    kept = ~failed & ~F.coalesce(diverges, F.lit(False))
    return measured.withColumns({**found, "base_failed": failed, "kept": kept})


def _struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _candidate_profiles(references: Sequence[LanguageProfile]) -> Column:
    """The reference of the row's language, or all of them if it has none."""
    entries = json.dumps(
        {reference.lang: reference._asdict() for reference in references}
    )
    fields = "common_words: array<string>, word_counts: array<long>, character_counts: array<long>"
    by_language = F.from_json(F.lit(entries), f"map<string, struct<{fields}>>")
    own = F.try_element_at(by_language, F.col("lang").cast("string"))
    return F.when(own.isNotNull(), F.array(own)).otherwise(F.map_values(by_language))


def _character_counts(text: Column, visible: Column) -> Column:
    """The counts of `CHARACTER_CLASSES`, plain letters and the rest of the `visible` characters."""

    def count(rest: Column) -> Column:
        def among(members: str) -> Column:
            return F.length(F.regexp_replace(rest, f"[^{members}]+", "")).cast("long")

        plain = visible - F.length(rest) + among(_PLAIN_LETTERS)
        return _with_remainder(F.array(*map(among, CHARACTER_CLASSES), plain), visible)

    return let(F.regexp_replace(text, _COMMON_CHARS_PATTERN, ""), count)


def _word_counts(words: Column, common: Column) -> Column:
    counts = F.transform(
        common, lambda word: F.size(words) - F.size(F.array_remove(words, word))
    )
    return _with_remainder(counts.cast("array<long>"), F.size(words))


def _with_remainder(counts: Column, total: Column) -> Column:
    return let(counts, lambda known: F.array_append(known, total - array_sum(known)))


def _jensen_shannon_distance(counts: Column, expected: Column) -> Column:
    """The Jensen-Shannon distance in bits, less the divergence that sampling alone can explain.

    That divergence follows a scaled chi-squared law, and two deviations above its mean are allowed.
    """

    def shares(histogram: Column) -> Column:
        return let(
            array_sum(histogram),
            lambda total: F.transform(histogram, lambda n: n / total),
        )

    def divergence(p: Column, q: Column) -> Column:
        halves = (
            F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)
        )
        return sum(halves) / 2

    def measure(observed: Column) -> Column:
        size = array_sum(observed)
        raw = array_sum(
            F.zip_with(shares(observed), shares(expected), divergence), "double"
        )
        freedom = F.size(observed) - 1
        chance = (freedom + 2 * F.sqrt(2 * freedom)) / (8 * math.log(2) * size)
        return F.when(size > 0, F.sqrt(F.greatest(raw - chance, F.lit(0.0))))

    return let(counts, measure)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def _count_repeated_trigram_words(words: Column) -> Column:
    """The number of words that lie in a run of three that occurs more than once.

    Each run becomes one number, its hash above its position, and a fast sort of those finds the
    few runs whose hash repeats. Sorting just these by their words then decides exactly.
    """

    def run_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def keyed(start: Column) -> Column:
        return F.shiftleft(F.hash(*run_at(start)).cast("long"), 32) + start

    def spelled(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return _struct(run=F.concat_ws(" ", *run_at(start)), start=start)

    keys = F.transform(F.sequence(F.lit(0), F.size(words) - 3), keyed)
    suspects = _elements_with_duplicate_keys(keys, lambda key: F.shiftright(key, 32))
    repeated = _elements_with_duplicate_keys(
        F.transform(suspects, spelled), lambda each: each["run"]
    )
    covered = F.flatten(
        F.transform(repeated["start"], lambda at: F.array(at, at + 1, at + 2))
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(covered))).otherwise(0)


def _elements_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The elements whose `key`, which must lead their sort order, occurs more than once."""

    def repeated(ordered: Column) -> Column:
        def has_twin(value: Column, index: Column) -> Column:
            before = key(F.get(ordered, index - 1))
            after = key(F.get(ordered, index + 1))
            return key(value).isin(before, after)

        return F.filter(ordered, has_twin)

    return let(F.sort_array(values), repeated)
