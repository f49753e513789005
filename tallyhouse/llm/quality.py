"""Quality rules by distribution divergence, in built-in functions only.

A document is described by two histograms: of its characters by class, and of its words over a
list of common words plus one bin for all others. Each language of the corpus gets a reference for
both. Text that is far from every reference, by Jensen-Shannon distance, is not running prose:
symbol soup, shouting, tables and keyword lists.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import bind_once, nested_literal, select_texts
from tallyhouse.llm.function_words import ALL_FUNCTION_WORDS
from tallyhouse.llm.selection import row_key, exclude_by_row_key
from tallyhouse.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# The character classes besides white space and "anything else". Marks and letters of scripts
# without case count as lower case.
LOWER_CASE = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
RARE_CHAR_CLASSES = {
    "upper case": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "prose punctuation": r".,;:'\"()\p{Pd}\p{Pi}\p{Pf}、。，",
}

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REFERENCES_SCHEMA = (
    "array<struct<lang: string, classes: array<double>, words: array<double>>>"
)


@dataclass(frozen=True)
class QualityRules:
    """The thresholds. Distances lie between 0 (same distribution) and 1 (nothing in common)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.12
    max_word_distance: float = 0.22
    # The histograms of n words are off by chance alone, so a squared limit grows by this over n.
    class_allowance: float = 3.5
    word_allowance: float = 6.0
    # A language needs this many documents that pass the base rules to get its own reference.
    min_reference_documents: int = 10
    # References become part of the plan. Smaller languages beyond this number share one.
    max_references: int = 500
    common_words: Sequence[str] = ALL_FUNCTION_WORDS


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per row of `docs` (`doc_id`, `text`, `lang`), with its counts and its verdict.

    - `n_words`, and `word_chars`, the code points in them; `n_symbols`, the characters of `SYMBOL`.
    - `n_dup_lines`: lines with a word that equal an earlier line.
    - `n_repeat_words`: words inside a three-word window that the text has at least twice.
    - `base_failed`: the text is too short for its histograms to mean much, or too repetitive.
    - `reference_lang`, `class_distance`, `word_distance`: the nearest reference and how near it is.
      If it is too far, its even blends with the others are tried too, so that bilingual texts stay.
    - `kept`: the base rules hold, and both distances are within their limits.

    `lang` only groups documents into references, so a wrong or null one never rejects a document;
    documents without one share a reference. Null and empty texts count zero and fail. Distances
    are null for a text under `min_words`, and if no language has enough documents, in which case
    the base rules decide alone. Repeated rows are each judged, ties between references go to the
    first language by name, and an empty table gives no rows.
    """
    distances = "reference_lang", "class_distance", "word_distance"
    return _apply_quality_rules(docs, rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", *distances
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The documents that `judge_quality` keeps, with all their columns.

    Each row stays or goes by its own text, even if its `doc_id` is null or shared with others.
    """
    return exclude_by_row_key(
        docs, _apply_quality_rules(docs, rules).filter(~F.col("kept"))
    )


def jensen_shannon_distance(histogram: Column, reference: Column) -> Column:
    """The distance between a sparse histogram of (`bin`, `share`) and a dense array of shares.

    Disjoint distributions are one bit apart, and only the bins that both have reduce that.
    """

    def overlap(total: Column, entry: Column) -> Column:
        p, q = entry["share"], reference[entry["bin"]]
        return total + F.when(q > 0, p * F.log1p(q / p) + q * F.log1p(p / q)).otherwise(
            0.0
        )

    bits = 1 - F.aggregate(histogram, F.lit(0.0), overlap) / (2 * math.log(2))
    return F.sqrt(F.greatest(bits, F.lit(0.0)))


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    profiles = materialize(_compute_profiles(docs, rules))
    # The first references still hold the junk, so they are fitted again on what they keep.
    draft = _compare_to_references(
        profiles,
        _compute_reference_histograms(profiles.filter(~F.col("base_failed")), rules),
        rules,
    )
    references = _compute_reference_histograms(draft.filter("kept"), rules)
    return _compare_to_references(profiles, references, rules) if references else draft


def _compute_profiles(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """The counts and both histograms. This is the only pass over the texts."""
    text = F.col("text")
    words = F.col("words")
    rare = F.col("rare")
    split = select_texts(docs, F.col("lang").cast("string")).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            # Few characters are left here, which makes counting the other classes cheap.
            "rare": _remove_chars(
                _remove_chars(text, "[a-z ]"), rf"[\x09-\x0D{LOWER_CASE}]"
            ),
        }
    )
    measured = split.withColumn("word_chars", F.length(F.concat_ws("", words)))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.col("word_chars"),
        "n_symbols": _count_chars(rare, SYMBOL_PATTERN),
        "n_dup_lines": bind_once(
            lines, lambda found: F.size(found) - F.size(F.array_distinct(found))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return measured.select(
        "doc_id",
        "lang",
        row_key().alias("row_key"),
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        _char_class_histogram(text, F.col("word_chars"), rare).alias("classes"),
        _word_histogram(words, rules.common_words).alias("words"),
    ).withColumn("base_failed", (F.col("n_words") < rules.min_words) | too_repetitive)


def _remove_chars(text: Column, characters: str) -> Column:
    return F.regexp_replace(text, f"{characters}+", "")


def _count_chars(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(_remove_chars(text, characters))


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows together; the starts of those then tell the words covered.

    Sorting text is slow, so a first sort of hashes rules out the windows that are surely unique.
    """
    count = F.size(words) - 2

    def window(start: Column) -> tuple[Column, ...]:
        return words[start], words[start + 1], words[start + 2]

    def with_twin(entries: Column, value: Callable[[Column], Column]) -> Column:
        def among(ordered: Column) -> Column:
            def has_twin(entry: Column, at: Column) -> Column:
                return value(entry).isin(
                    *(value(F.get(ordered, at + step)) for step in (-1, 1))
                )

            return F.filter(ordered, has_twin)

        return bind_once(F.sort_array(entries), among)

    # A key is a window's hash in its upper half and its start in the lower one.
    keys = F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda start: F.shiftleft(F.xxhash64(*window(start)), 32).bitwiseOR(start),
    )
    suspects = F.transform(
        with_twin(keys, lambda key: F.shiftright(key, 32)),
        lambda key: key.bitwiseAND(2**31 - 1).cast("int"),
    )
    spelled = F.transform(
        suspects,
        lambda start: F.struct(
            F.array(*window(start)).alias("words"), start.alias("at")
        ),
    )
    repeated = F.sort_array(with_twin(spelled, lambda entry: entry["words"])["at"])

    def covered(starts: Column) -> Column:
        gains = F.transform(
            starts, lambda at, i: F.least(F.get(starts, i + 1) - at, F.lit(3))
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    return F.when(count > 1, bind_once(repeated, covered)).otherwise(0)


def _char_class_histogram(text: Column, word_chars: Column, rare: Column) -> Column:
    counts = F.array(
        F.length(text) - word_chars,
        word_chars - F.length(rare),
        *(_count_chars(rare, f"[{members}]") for members in RARE_CHAR_CLASSES.values()),
        _count_chars(rare, f"[^{''.join(RARE_CHAR_CLASSES.values())}]"),
    )
    return _normalize_histogram(
        F.transform(counts, lambda count, at: _histogram_bin(at, count)), F.length(text)
    )


def _word_histogram(words: Column, common_words: Sequence[str]) -> Column:
    """Bin 0 holds the words that are not spelled exactly like a common one; the list follows."""
    listed = nested_literal(list(common_words), "array<string>")

    def tally(common: Column) -> Column:
        distinct = F.transform(
            F.array_distinct(common),
            lambda word: _histogram_bin(
                F.array_position(listed, word).cast("int"),
                F.size(common) - F.size(F.array_remove(common, word)),
            ),
        )
        return F.concat(
            F.array(_histogram_bin(F.lit(0), F.size(words) - F.size(common))), distinct
        )

    common = F.filter(words, lambda word: word.isin(*common_words))
    return _normalize_histogram(bind_once(common, tally), F.size(words))


def _histogram_bin(number: Column, count: Column) -> Column:
    return F.struct(number.alias("bin"), count.alias("count"))


def _normalize_histogram(bins: Column, total: Column) -> Column:
    filled = F.filter(bins, lambda entry: entry["count"] > 0)
    return bind_once(
        total,
        lambda whole: F.transform(
            filled,
            lambda entry: F.struct(
                entry["bin"].alias("bin"), (entry["count"] / whole).alias("share")
            ),
        ),
    )


def _compute_reference_histograms(
    profiles: DataFrame, rules: QualityRules
) -> list[dict]:
    """The mean histograms of each language, in which every document weighs the same."""
    largest = (
        profiles.dropna(subset="lang")
        .groupBy("lang")
        .count()
        .filter(F.col("count") >= rules.min_reference_documents)
        .orderBy(F.desc("count"), "lang")
        .take(rules.max_references)
    )
    group = F.when(F.col("lang").isin([row.lang for row in largest]), F.col("lang"))
    sums = (
        profiles.select(group.alias("lang"), "classes", "words")
        .unpivot("lang", ["classes", "words"], "kind", "histogram")
        .select("lang", "kind", F.inline("histogram"))
        .groupBy("lang", "kind", "bin")
        # Decimals add up alike in any order.
        .agg(F.sum(F.col("share").cast("decimal(12,11)")).cast("double"))
    )
    sizes = {
        "classes": len(RARE_CHAR_CLASSES) + 3,
        "words": len(rules.common_words) + 1,
    }
    totals: dict[str | None, dict[str, list[float]]] = {}
    for lang, kind, number, share in sums.collect():
        empty = {name: [0.0] * size for name, size in sizes.items()}
        totals.setdefault(lang, empty)[kind][number] = share
    references = []
    for lang, kinds in totals.items():
        documents = round(sum(kinds["classes"]))
        if documents >= rules.min_reference_documents:
            means = {
                kind: [total / documents for total in bins]
                for kind, bins in kinds.items()
            }
            references.append({"lang": lang, **means})
    return references


def _compare_to_references(
    profiles: DataFrame, references: list[dict], rules: QualityRules
) -> DataFrame:
    def limit(distance: float, allowance: float) -> Column:
        return F.sqrt(distance**2 + allowance / F.col("n_words"))

    def compare(reference: Column) -> Column:
        distances = F.struct(
            reference["lang"].alias("reference_lang"),
            jensen_shannon_distance(F.col("classes"), reference["classes"]).alias(
                "class_distance"
            ),
            jensen_shannon_distance(F.col("words"), reference["words"]).alias(
                "word_distance"
            ),
        )
        return bind_once(
            distances, lambda to: F.struct(strain(to).alias("strain"), to.alias("to"))
        )

    def strain(distances: Column) -> Column:
        """The greater of the two distances, each as a multiple of its limit."""
        return F.greatest(
            distances["class_distance"]
            / limit(rules.max_class_distance, rules.class_allowance),
            distances["word_distance"]
            / limit(rules.max_word_distance, rules.word_allowance),
        )

    def blend(one: Column, other: Column) -> Column:
        halves = (
            F.zip_with(one[kind], other[kind], lambda p, q: (p + q) / 2).alias(kind)
            for kind in ("classes", "words")
        )
        return F.struct(one["lang"].alias("lang"), *halves)

    def best_of(singles: Column) -> Column:
        best = F.array_min(singles)
        main = known[F.array_position(singles, best).cast("int") - 1]
        blends = F.transform(
            known, lambda other: bind_once(blend(main, other), compare)
        )
        return F.when(best["strain"] > 1, F.array_min(blends)).otherwise(best)

    known = nested_literal(references, _REFERENCES_SCHEMA)
    nearest = bind_once(F.transform(known, compare), best_of)
    long_enough = F.col("n_words") >= max(rules.min_words, 1)
    is_near = F.coalesce(F.col("nearest.strain") <= 1, F.lit(True))
    return profiles.withColumn(
        "nearest", F.explode(F.array(F.when(long_enough, nearest)))
    ).select(
        *profiles.columns,
        "nearest.to.*",
        (~F.col("base_failed") & is_near).alias("kept"),
    )
