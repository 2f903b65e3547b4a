"""An exact similarity self-join of names within an edit distance of two.

Two such names become equal after deleting up to two characters from each, so they can be joined
on their deletion variants. Most variants are unnecessary: the first edit can always be placed
where the names' common prefix ends, and the last where their common suffix begins. A name thus
only needs variants at its *branch positions*, where it diverges from another name with the same
prefix (or suffix). A name has few branch positions regardless of its length, and sharing a word
such as "Park" does not make two names a candidate pair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.columns import explode_variants
from curbstone.functions.text import remove_substring
from curbstone.operators.lookup import Lookup

MAX_EDITS = 2

_BLOCK_CHARS = 64


def find_similar_name_pairs(names: DataFrame) -> DataFrame:
    """Return all pairs ``name`` < ``other_name`` in the same ``scope`` at most two ``edits`` apart.

    `names` must have the columns ``scope`` and ``name``, with no nulls or duplicate rows.
    """
    keyed = names.withColumn("digest", F.unhex(F.sha2("name", 256)))
    repartitioned = keyed.repartition(
        runtime.get_shuffle_partitions(names.sparkSession), "scope", "digest"
    )
    hashed = _with_branch_positions(runtime.checkpoint(repartitioned)).withColumn(
        "hashes", _variant_hashes()
    )
    variants = runtime.checkpoint(hashed).select(
        "scope", "name", F.explode("hashes").alias("hash")
    )
    # Few variants are shared between names, and finding them only requires shuffling the hashes.
    shared_hashes = Lookup.computed(
        variants.groupBy("hash").count().where("count > 1").drop("count")
    )
    candidates = Lookup.computed(shared_hashes.join_to(variants, ["hash"], "left_semi"))
    other_candidates = candidates.select(
        "scope", "hash", F.col("name").alias("other_name")
    )
    is_ordered = F.col("name") < F.col("other_name")
    return (
        other_candidates.join_to(
            candidates.rows, ["scope", "hash"], "inner", is_ordered
        )
        .withColumn("edits", F.levenshtein("name", "other_name", MAX_EDITS))
        .where(F.col("edits") > 0)
        .select("scope", "name", "other_name", "edits")
        .distinct()
    )


def _with_branch_positions(names: DataFrame) -> DataFrame:
    """Add each name's 1-based branch positions as ``prefix_forks`` and ``suffix_forks``."""
    affixes = _explode_affixes(names)
    next_char = F.coalesce("goes_on", F.lit(-1))
    branch_flags = affixes.groupBy("stem").agg(
        (F.min(next_char) != F.max(next_char)).alias("is_fork")
    )
    return (
        Lookup.computed(branch_flags.where("is_fork").select("stem"))
        .join_to(affixes, ["stem"], "left_semi")
        .groupBy("scope", "digest")
        .agg(
            F.collect_list(F.when(F.col("is_prefix"), F.col("position"))).alias(
                "prefix_forks"
            ),
            F.collect_list(F.when(~F.col("is_prefix"), F.col("position"))).alias(
                "suffix_forks"
            ),
        )
        .join(names, ["scope", "digest"])
    )


def _explode_affixes(names: DataFrame) -> DataFrame:
    """Return one row per prefix and suffix of each name, with its hash and the adjacent character.

    Names are split into blocks, and a prefix's hash combines the hashes of its blocks. Rows carry
    the ``digest`` instead of the name itself, so the cost is linear in the name's length.
    """
    name_length = F.col("size")
    block_start = F.col("place") * _BLOCK_CHARS
    offset_in_block = F.col("taken")

    def split_into_blocks(text: Column) -> Column:
        # The pattern also matches at the end, so a full last block is followed by an empty one.
        return F.regexp_extract_all(text, F.lit(f"(?s).{{0,{_BLOCK_CHARS}}}"), 0)

    directions = [
        {
            "is_prefix": F.lit(True),
            "blocks": split_into_blocks(F.col("name")),
            "size": F.length("name"),
        },
        {
            "is_prefix": F.lit(False),
            "blocks": split_into_blocks(F.reverse("name")),
            "size": F.length("name"),
        },
    ]
    block_window = Window.partitionBy("scope", "digest", "is_prefix").orderBy("place")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.sequence(
        F.lit(0), F.least(F.lit(_BLOCK_CHARS - 1), name_length - block_start)
    )
    affix_length = block_start + offset_in_block
    return (
        names.select("scope", "digest", explode_variants(directions))
        .select("*", F.posexplode("blocks").alias("place", "block"))
        .where(block_start <= name_length)
        .withColumn(
            "before", F.bit_xor(F.xxhash64("place", "block")).over(preceding_blocks)
        )
        .withColumn("taken", F.explode(offsets))
        .select(
            "scope",
            "digest",
            "is_prefix",
            F.xxhash64(
                "scope", "is_prefix", "before", F.left("block", offset_in_block)
            ).alias("stem"),
            F.when(F.col("is_prefix"), affix_length + 1)
            .otherwise(name_length - affix_length)
            .alias("position"),
            F.when(
                affix_length < name_length,
                F.ascii(F.substr("block", offset_in_block + 1, F.lit(1))),
            ).alias("goes_on"),
        )
    )


def _variant_hashes() -> Column:
    """Hash the name with a character deleted at a prefix branch, a suffix branch, both or neither.

    Also include variants with two adjacent characters deleted at a prefix branch: when two names
    differ by an insertion, their common suffix may extend across the inserted text.
    """
    name = F.col("name")
    suffix_positions = F.array_remove("suffix_forks", 0)

    def build_prefix_variants(prefix_pos: Column) -> Column:
        later_positions = F.filter(suffix_positions, lambda pos: pos > prefix_pos)
        double_deletions = F.transform(
            later_positions,
            lambda pos: remove_substring(remove_substring(name, pos), prefix_pos),
        )
        return F.concat(
            F.array(
                remove_substring(name, prefix_pos),
                remove_substring(name, prefix_pos, 2),
            ),
            double_deletions,
        )

    variants = F.concat(
        F.array(name),
        F.transform(suffix_positions, lambda pos: remove_substring(name, pos)),
        F.flatten(F.transform("prefix_forks", build_prefix_variants)),
    )
    return F.array_distinct(
        F.transform(variants, lambda variant: F.xxhash64("scope", variant))
    )
