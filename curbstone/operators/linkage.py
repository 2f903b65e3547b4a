"""Candidate pair generation and similarity features for record linkage of two lists of names."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.columns import ColumnOrName, let
from curbstone.functions.text import normalize_name, remove_substring
from curbstone.operators.lookup import Lookup

SIMILARITY_COLUMNS = (
    "equal",
    "by_edits",
    "left_covered",
    "right_covered",
    "mutual",
    "same_word",
)

# A word that occurs in more texts than this is not enough, on its own, to pair two texts that
# each already have a token-sort match.
_LARGE_BLOCK_SIZE = 32


def normalize_words(name: ColumnOrName) -> Column:
    """Normalize a name and keep only its words, separated by single spaces."""
    return F.trim(F.regexp_replace(normalize_name(name), r"[^\p{L}\p{M}\p{N}]+", " "))


def generate_candidate_pairs(
    left: DataFrame, right: DataFrame, min_typo_length: int = 4
) -> DataFrame:
    """Return candidate pairs of ``left`` and ``right`` texts with `SIMILARITY_COLUMNS` in [0, 1].

    Each input is a single column of `normalize_words` output. A text's blocking key is its rarest
    word: it is paired with every text on the other side that contains that word or, if none does,
    a word one typo away. It is also paired with texts that differ from it only in spaces. Frequent
    words such as "Park" therefore generate no pairs unless a text has no rarer word. Such a text is
    also blocked on the first rare word n-gram found for it.

    A token-sort match is a text on the other side with the same words in any order. A text without
    one keeps all its pairs, with no limit. Two texts that each have one and are blocked on a
    frequent word are paired only if their other words also match, allowing for word order,
    abbreviations, typos and extra words in one of them.

    Words shorter than `min_typo_length` must match exactly, as too many others are one edit away.
    """
    combined = left.select("*", F.lit(True)).union(right.select("*", F.lit(False)))
    texts = (
        combined.toDF("text", "is_left")
        .distinct()
        .withColumn("initials", _initials_bitmask())
    )
    # Index the full text as an extra word. The leading space avoids collisions with real words.
    full_text_key = F.concat(F.lit(" "), F.replace("text", F.lit(" ")))
    words = F.array_append(F.array_distinct(F.split("text", " ")), full_text_key)
    index = Lookup.computed(
        _flag_token_sort_matches(texts).withColumn("word", F.explode(words))
    )

    is_full_text = F.col("word").startswith(" ")
    is_left = F.col("is_left")
    blocking_keys, ngram_dfs = _select_rare_ngrams(
        index.rows.where(~is_full_text), min_typo_length
    )
    if ngram_dfs:
        index = Lookup.computed(reduce(DataFrame.unionByName, ngram_dfs, index.rows))
    full_text_rows = index.rows.where(is_full_text).withColumns(
        {"same_word": F.lit(True), "uses": F.lit(0)}
    )
    text, candidate = F.col("text"), F.col("found")
    is_frequent_word = (F.col("uses") > _LARGE_BLOCK_SIZE) & ~F.col("word").contains(
        " "
    )
    is_weak_match = is_frequent_word & F.col("has_twin") & F.col("found_has_twin")
    pairs = (
        _join_blocks(blocking_keys.unionByName(full_text_rows), index)
        .where(~is_weak_match | _words_match())
        .groupBy(
            F.when(is_left, text).otherwise(candidate).alias("left"),
            F.when(is_left, candidate).otherwise(text).alias("right"),
        )
        .agg(
            _occurs_on_both_sides().alias("mutual"),
            F.bool_or("same_word").alias("same_word"),
        )
    )
    return _with_similarities(pairs)


def _join_blocks(blocking_keys: DataFrame, index: Lookup) -> DataFrame:
    """Join each blocking key to the other side's texts (``found``) indexed under the same word."""
    spark = blocking_keys.sparkSession
    join_keys = ["is_left", "word"]
    num_partitions = runtime.get_shuffle_partitions(spark)
    salted_keys = [*join_keys, "salt"]
    # Pair counts grow quadratically, so scale the salt count with the square of the block size.
    num_salts = F.floor(F.pow("uses", 2) / runtime.get_max_group_rows(spark)) + 1
    blocking_keys = blocking_keys.withColumn(
        "salt",
        F.pmod(F.xxhash64("text"), F.least(num_salts, F.lit(4 * num_partitions))),
    )
    other_side = index.select(
        (~F.col("is_left")).alias("is_left"),
        "word",
        F.col("text").alias("found"),
        *(F.col(name).alias(f"found_{name}") for name in ("has_twin", "initials")),
    )
    candidates = other_side.join_to(
        blocking_keys.select(*salted_keys).distinct(), join_keys, "inner"
    )
    return blocking_keys.repartition(num_partitions, *salted_keys).join(
        candidates.hint("merge"), salted_keys
    )


def _flag_token_sort_matches(texts: DataFrame) -> DataFrame:
    """Add ``has_twin``: whether a text on the other side has the same words in any order."""
    keyed = texts.withColumn(
        "words", F.array_join(F.sort_array(F.split("text", " ")), " ")
    )
    match_flags = keyed.groupBy("words").agg(_occurs_on_both_sides().alias("has_twin"))
    return keyed.join(match_flags, "words").drop("words")


def _initials_bitmask() -> Column:
    """Encode the first letters of the words in ``text`` as a bitmask."""
    bits = F.expr(
        "transform(split(text, ' '), word -> shiftleft(1L, ascii(word) % 64))"
    )
    return F.aggregate(
        bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
    )


def _words_match() -> Column:
    """Check whether every word in ``text`` has a fuzzy match in ``found``, or vice versa."""

    def is_fuzzy_match(word: Column, other_word: Column) -> Column:
        edit_distance = F.levenshtein(word, other_word)
        length_diff = F.abs(F.length(word) - F.length(other_word))
        # An abbreviation keeps the first letter and differs only by deletions.
        same_initial = F.substring(word, 1, 1) == F.substring(other_word, 1, 1)
        return edit_distance <= F.when(
            same_initial, F.greatest(length_diff, F.lit(2))
        ).otherwise(1)

    def is_fuzzy_subset(
        text_col: str, initials_col: str, other_text_col: str
    ) -> Column:
        # Compare bitmasks first, as they are far cheaper than words. Allow one mistyped initial.
        shared_initials = F.col("initials").bitwiseAND(F.col("found_initials"))
        return (
            F.bit_count(initials_col) - F.bit_count(shared_initials) <= 1
        ) & F.forall(
            F.split(text_col, " "),
            lambda word: F.exists(
                F.split(other_text_col, " "),
                lambda other_word: is_fuzzy_match(word, other_word),
            ),
        )

    return is_fuzzy_subset("text", "initials", "found") | is_fuzzy_subset(
        "found", "found_initials", "text"
    )


def _select_rare_ngrams(
    words: DataFrame, min_typo_length: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each text's blocking keys and the word n-grams that must be indexed to match them."""
    text_cols = words.drop("word").columns
    ngram_size = 1
    blocking_keys = _select_blocking_words(words, min_typo_length)
    key_dfs = []
    ngram_dfs = []
    while True:
        ngram_size += max(1, ngram_size // 2)
        needs_longer_ngram = (F.col("uses") > _LARGE_BLOCK_SIZE) & (
            F.size(F.split("text", " ")) >= ngram_size
        )
        blocking_keys, metrics = runtime.materialize_with_metrics(
            blocking_keys, crowded=F.count_if(needs_longer_ngram)
        )
        # N-grams only add candidates. The rarest word's block is always used, whatever its size.
        key_dfs.append(
            blocking_keys.where(~needs_longer_ngram) if ngram_dfs else blocking_keys
        )
        if not metrics["crowded"]:
            return reduce(DataFrame.unionByName, key_dfs), ngram_dfs
        frequent_keys = blocking_keys.where(needs_longer_ngram)
        large_blocks = Lookup.computed(frequent_keys.select("word").distinct())
        block_texts = (
            large_blocks.join_to(words, ["word"], "left_semi")
            .select(*text_cols)
            .distinct()
        )
        words = runtime.materialize(
            block_texts.withColumn("word", F.explode(_sorted_word_ngrams(ngram_size)))
        )
        ngram_dfs.append(words)
        blocking_keys = _select_blocking_words(words, min_typo_length).join(
            frequent_keys, text_cols, "left_semi"
        )


def _select_blocking_words(words: DataFrame, min_typo_length: int) -> DataFrame:
    """Select each text's rarest word if both sides have it (``same_word``), else its typo variants."""
    vocabulary = words.groupBy("word").agg(
        F.count("*").alias("uses"), _occurs_on_both_sides().alias("on_both_sides")
    )
    typo_index = Lookup.computed(_with_typo_keys(vocabulary, min_typo_length))
    # Include typo variants in a word's frequency, so that "Parc" is no rarer than "Park".
    word_frequencies = (
        Lookup.computed(typo_index.rows.groupBy("key").agg(F.sum("uses").alias("uses")))
        .join_to(typo_index.rows.drop("uses"), ["key"])
        .groupBy("word", "on_both_sides")
        .agg(F.max("uses").alias("uses"))
    )
    rarest_word_agg = F.min(
        F.struct("uses", -F.length("word"), "word", "on_both_sides")
    )
    text_cols = words.drop("word").columns
    rarest_words = (
        Lookup.computed(word_frequencies)
        .join_to(words, ["word"])
        .groupBy(*text_cols)
        .agg(rarest_word_agg.alias("choice"))
        .select(*text_cols, "choice.word", "choice.uses", "choice.on_both_sides")
        .withColumnRenamed("on_both_sides", "same_word")
    )
    unmatched = _with_typo_keys(
        rarest_words.where("NOT same_word"), min_typo_length
    ).drop("word")
    typo_variants = (
        typo_index.select("key", "word")
        .join_to(unmatched, ["key"], "inner")
        .drop("key")
    )
    return rarest_words.where("same_word").unionByName(typo_variants.distinct())


def _sorted_word_ngrams(ngram_size: int) -> Column:
    """Return the distinct word n-grams of ``text``, each with its words sorted alphabetically."""

    def build_ngrams(words: Column) -> Column:
        slices = F.transform(
            words, lambda _, i: F.sort_array(F.slice(words, i + 1, ngram_size))
        )
        ngrams = F.filter(slices, lambda ngram: F.size(ngram) == ngram_size)
        return F.array_distinct(
            F.transform(ngrams, lambda ngram: F.array_join(ngram, " "))
        )

    return let(F.split("text", " "), build_ngrams)


def _occurs_on_both_sides() -> Column:
    return F.min("is_left") != F.max("is_left")


def _with_typo_keys(words: DataFrame, min_length: int) -> DataFrame:
    """Explode words into hashed deletion variants (``key``). Words one edit apart share a key."""
    # Deleting one position past the end yields the original word.
    end = F.length("word") + 1
    positions = F.sequence(F.when(end > min_length, 1).otherwise(end), end)
    keys = F.transform(positions, lambda pos: F.xxhash64(remove_substring("word", pos)))
    return words.withColumn("key", F.explode(F.array_distinct(keys)))


def _with_similarities(pairs: DataFrame) -> DataFrame:
    left, right = F.col("left"), F.col("right")
    shared_trigram_count = F.size(F.array_intersect("left_grams", "right_grams"))
    max_length = F.greatest(F.length(left), F.length(right), F.lit(1))
    scored_pairs = pairs.withColumns(
        {"left_grams": _trigrams(left), "right_grams": _trigrams(right)}
    ).withColumns(
        {
            "equal": left == right,
            "by_edits": 1 - F.levenshtein(left, right) / max_length,
            "left_covered": shared_trigram_count / F.size("left_grams"),
            "right_covered": shared_trigram_count / F.size("right_grams"),
        }
    )
    return scored_pairs.select(
        left, right, *(F.col(name).cast("double") for name in SIMILARITY_COLUMNS)
    )


def _trigrams(text: Column) -> Column:
    padded = F.concat(F.lit("  "), text, F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit("(?=(...))")))
