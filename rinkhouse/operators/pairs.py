"""Exact similarity joins and co-occurrence counts that avoid all-pairs comparison in large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number, xxhash64

from rinkhouse.operators.joins import salted_join
from rinkhouse.sources.scratch import materialize

# Indexing every single-character deletion is quadratic in text length, so longer texts are indexed by their halves.
_SHORT_TEXT_LENGTH = 200


def find_pairs_within_one_edit(texts: DataFrame) -> DataFrame:
    """Find all pairs of rows (`id`, `block`, `text`) in the same block with an edit distance of at most 1.

    Returns `id`, `other_id` (the greater ID), `block` and `distance`. Matching texts become equal after deleting at
    most one character from each, so distinct texts are indexed by their deletion variants and compared only when
    they share one. The cost scales with the number of near matches rather than block size. Long texts are matched
    on their first or last half, since a single edit leaves one half unchanged.
    """
    texts = materialize(texts.withColumn("text_id", xxhash64("block", "text")))
    distinct_texts = texts.drop("id").distinct()
    deletion_hashes = "transform(sequence(0, length(text)), i -> xxhash64(block, left(text, i) || substr(text, i + 2)))"
    half_hashes = """flatten(transform(array(length(text), length(text) - 1), shorter -> array(
        xxhash64(block, shorter, left(text, shorter DIV 2)), xxhash64(block, right(text, shorter DIV 2), shorter))))"""
    index_keys = f"IF(length(text) <= {_SHORT_TEXT_LENGTH}, {deletion_hashes}, array()) || IF(length(text) >= {_SHORT_TEXT_LENGTH}, {half_hashes}, array())"
    index_df = distinct_texts.selectExpr(
        "text_id", f"explode(array_distinct({index_keys})) AS deletion"
    )
    # Force a sort-merge join: the optimizer underestimates the size of the exploded index and would broadcast it.
    candidates = materialize(
        index_df.join(
            index_df.withColumnRenamed("text_id", "other_text_id").hint("merge"),
            "deletion",
        )
        .filter("text_id < other_text_id")
        .select("text_id", "other_text_id")
        .union(
            texts.groupBy("text_id")
            .count()
            .filter("count > 1")
            .select("text_id", "text_id")
        )
        .distinct()
    )
    other_texts = texts.toDF(*(f"other_{column}" for column in texts.columns))
    return (
        salted_join(
            texts.join(candidates, "text_id"), other_texts, ["other_text_id"], by="id"
        )
        .filter("block = other_block AND (text_id <> other_text_id OR id < other_id)")
        .filter(_within_one_edit_sql("text", "other_text"))
        .selectExpr(
            "least(id, other_id) AS id",
            "greatest(id, other_id) AS other_id",
            "block",
            "int(text <> other_text) AS distance",
        )
    )


def _within_one_edit_sql(a: str, b: str) -> str:
    """Build a SQL predicate that tests whether `a` and `b` are at most one edit apart.

    Spark's `levenshtein` is quadratic, so long texts are compared by the suffixes after their first mismatch.
    """
    prefix_length = f"""aggregate(sequence(29, 0), 0, (known, power) -> IF(
        left({a}, known + shiftleft(1, power)) = left({b}, known + shiftleft(1, power)),
        known + shiftleft(1, power), known))"""
    suffix_template = "substr({0}, {2} + 1 + int(length({0}) >= length({1})))"
    suffixes_match = f"{suffix_template.format(a, b, prefix_length)} = {suffix_template.format(b, a, prefix_length)}"
    return f"IF(length({a}) <= {_SHORT_TEXT_LENGTH}, levenshtein({a}, {b}, 1) >= 0, {suffixes_match})"


def find_frequent_pairs(
    members: DataFrame,
    group_keys: Sequence[str],
    min_support: int,
    max_direct_size: int = 64,
) -> DataFrame:
    """Find all pairs of members that co-occur in at least `min_support` groups.

    `members` has the non-null `group_keys` columns, `member` and a `marked` flag. Duplicate members in a group count
    once and are marked if any of their rows is. Returns `a`, `b` (with `a < b`), `together` and `both_marked`.

    Groups of up to `max_direct_size` rows are counted directly, at a bounded cost per row. Larger groups use
    prefix filtering instead of enumerating all pairs, and the result is still exact.
    """
    large_groups = materialize(
        members.groupBy(*group_keys).count().filter(f"count > {max_direct_size}")
    )
    if large_groups.isEmpty():
        return _count_pairs_directly(members, group_keys).filter(
            f"together >= {min_support}"
        )

    small_group_pairs = materialize(
        _count_pairs_directly(
            members.join(large_groups, list(group_keys), "anti"), group_keys
        )
    )
    large_group_members = members.join(large_groups, list(group_keys)).groupBy(
        *group_keys, "count", "member"
    )
    large_group_members = materialize(
        large_group_members.agg(expr("bool_or(marked) AS marked"))
    )
    candidates = materialize(
        small_group_pairs.select("a", "b")
        .union(_prefix_candidates(large_group_members, group_keys, min_support))
        .distinct()
    )
    a_memberships = large_group_members.selectExpr(
        *group_keys, "member AS a", "marked AS a_marked"
    )
    large_group_pairs = (
        salted_join(candidates, a_memberships, ["a"], by="b")
        .join(
            large_group_members.selectExpr(
                *group_keys, "member AS b", "marked AS b_marked"
            ),
            [*group_keys, "b"],
        )
        .selectExpr(
            "a", "b", "1 AS together", "IF(a_marked AND b_marked, 1, 0) AS both_marked"
        )
    )
    return (
        small_group_pairs.unionByName(large_group_pairs)
        .groupBy("a", "b")
        .agg(expr("sum(together) AS together"), expr("sum(both_marked) AS both_marked"))
        .filter(f"together >= {min_support}")
    )


def _count_pairs_directly(members: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    # Range partitioning colocates groups with the same leading key, so repeated pairs are combined before the shuffle.
    return (
        members.repartitionByRange(*group_keys)
        .groupBy(*group_keys)
        .agg(
            expr("sort_array(collect_set(member)) AS ids"),
            expr("collect_set(IF(marked, member, NULL)) AS marked"),
        )
        .selectExpr("ids", "marked", "posexplode(ids) AS (index, a)")
        .selectExpr("a", "marked", "explode(slice(ids, index + 2, size(ids))) AS b")
        .groupBy("a", "b")
        .agg(
            expr("count(*) AS together"),
            expr(
                "count_if(array_contains(marked, a) AND array_contains(marked, b)) AS both_marked"
            ),
        )
    )


def _prefix_candidates(
    members: DataFrame, group_keys: Sequence[str], min_support: int
) -> DataFrame:
    """Return candidate pairs that could reach `min_support` from large groups alone.

    The smallest group shared by such a pair cannot be among either member's `min_support - 1` largest groups
    (Chaudhuri, Ganti and Kaushik, 2006), so those memberships are pruned.
    """
    size_window = Window.partitionBy("member").orderBy(desc("count"), *group_keys)
    largest_groups = members.withColumn("place", row_number().over(size_window)).filter(
        f"place < {min_support}"
    )
    prefix_df = materialize(
        members.join(largest_groups, [*group_keys, "member"], "anti")
    )
    left = prefix_df.selectExpr(*group_keys, "member AS a")
    right = prefix_df.selectExpr(*group_keys, "member AS b")
    return salted_join(left, right, group_keys, by="a").filter("a < b").select("a", "b")
