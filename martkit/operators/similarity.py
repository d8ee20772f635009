"""Find a near-duplicate of each set by Jaccard similarity, without an all-pairs comparison.

Identical sets are deduplicated first, and the remaining sets start in a single bucket. The search
uses prefix filtering (Bayardo, Ma and Srikant, 2007): with elements sorted rarest first, two
similar sets must share one of their first few elements. An oversized bucket is therefore split into
one sub-bucket per prefix element, and those are split recursively on the following elements. No
pair is lost, so the search is exact for sets of any size.

Splitting replicates a set once per sub-bucket, which is expensive for large sets. Buckets that are
not oversized are therefore prefiltered first: size and bitmask filters prune most pairs within the
join, before they are materialized. Each probe (a set that still needs a match) is verified against
its top candidate and stops probing once matched. Unmatched probes are verified against all their
candidates, unless splitting the bucket is cheaper.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, struct

from martkit.operators.relational import last_per_key
from martkit.operators.skew import join_aggregate, lookup_join
from martkit.scratch import broadcast_if_small, save_and_measure, scratch_table
from martkit.session import overridden

# Prefiltering a bucket member against this many probes costs about as much as splitting it.
MAX_SCREENED_PROBES = 10_000
# Cost of verifying a pair, which shuffles both sets, measured in elements copied by a split.
PAIR_COST = 32
# Buckets with more members than this are distributed across several tasks.
SLICE_MEMBERS = 10_000
_IS_CROWDED = f"seekers > {MAX_SCREENED_PROBES}"
_SIGNATURE_COLUMNS = ("size", "lot", "mask", "set_id")
# Each step is written to a table, so its shuffle files can be deleted without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_similar_items(
    items: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find up to one similar item per item. Requires unique `id`s and non-empty, distinct `elements`.

    Returns `id`, `similar_id` and their exact `similarity`, which is at least `threshold`.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not {threshold}")
    with overridden(items.sparkSession, _SHUFFLE_CLEANUP_CONF):
        items = scratch_table(items.select("id", "elements"))
        items = items.withColumn(
            "digest", expr("unhex(md5(to_json(sort_array(elements))))")
        )
        sets = scratch_table(_deduplicate_sets(items))
        matches = _find_set_matches(sets, threshold)
    matched_sets = sets.drop("elements").join(
        broadcast_if_small(matches), "set_id", "left"
    )
    matched_sets = matched_sets.filter("has_copies OR partner_id IS NOT NULL")
    return (
        lookup_join(items.drop("elements"), matched_sets, ["digest"], "inner")
        .selectExpr(
            "id",
            "coalesce(nullif(first_id, id), nullif(last_id, id), partner_id) AS similar_id",
            "if(first_id != last_id, 1.0D, similarity) AS similarity",
        )
        .filter("similar_id IS NOT NULL")
    )


def _deduplicate_sets(items: DataFrame) -> DataFrame:
    """Return one row per distinct set, with a `set_id` and its items' `first_id` and `last_id`."""
    sets = items.groupBy("digest").agg(
        expr("first(elements) AS elements"),
        expr("min(id) AS first_id"),
        expr("max(id) AS last_id"),
        expr("count(*) > 1 AS has_copies"),
    )
    return sets.withColumn("set_id", monotonically_increasing_id())


def _find_set_matches(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return at most one `partner_id` per `set_id`: the first item of a different, similar set.

    For each bucket member, `skipped` counts the elements that its matches in that bucket cannot
    contain, and `rest` holds the elements still to be processed. Each element toggles one bit of
    its set's `mask`. `lot` is a deterministic tie-breaker, and `seeking` marks the probes.
    """
    hashes_sql = "transform(elements, e -> xxhash64(e))"
    members = sets.selectExpr(
        "0L AS bucket",
        "set_id",
        "size(elements) AS size",
        "bigint(conv(hex(substr(digest, 1, 4)), 16, 10)) AS lot",
        f"aggregate({hashes_sql}, 0L, (mask, h) -> mask ^ shiftleft(1L, int(h & 63))) AS mask",
        "first_id = last_id AS seeking",
        "0 AS skipped",
        f"{hashes_sql} AS rest",
    )
    matches = sets.selectExpr(
        "set_id", "first_id AS partner_id", "1D AS similarity"
    ).limit(0)
    while True:
        members, bucket_metrics = save_and_measure(
            _add_bucket_stats(members, threshold),
            scratch_table,
            crowded=f"any({_IS_CROWDED})",
        )
        probes = scratch_table(
            _find_top_candidates(members.filter(f"NOT {_IS_CROWDED}"), threshold)
        )
        initial_pairs = probes.select("set_id", "other_set_id").union(
            _pair_with_smallest(members, threshold)
        )
        matches = _merge_best_matches(matches, initial_pairs, sets, threshold)
        probes, probe_metrics = save_and_measure(
            _find_unresolved_probes(probes, matches),
            scratch_table,
            some="count(*) > 0",
            split="any(split)",
        )
        pairs = _generate_candidate_pairs(
            probes.filter("NOT split"), members, threshold
        )
        if not bucket_metrics["crowded"] and not probe_metrics["split"]:
            if probe_metrics["some"]:
                matches = _merge_best_matches(
                    matches, pairs, sets, threshold, many_per_set=True
                )
            return matches
        buckets_to_split = broadcast_if_small(
            probes.filter("split").select("bucket").distinct()
        )
        members_to_split = join_aggregate(
            members, buckets_to_split, "bucket", "left_semi"
        )
        split_members, unsplit_members = _split_buckets(
            members.filter(_IS_CROWDED).unionByName(members_to_split), threshold
        )
        unsplit_probes = _mark_matched(unsplit_members, matches).filter("seeking")
        pairs = pairs.union(
            _generate_candidate_pairs(unsplit_probes, unsplit_members, threshold)
        )
        matches = _merge_best_matches(
            matches, pairs, sets, threshold, many_per_set=True
        )
        members = _mark_matched(split_members, matches)


def _add_bucket_stats(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each bucket's size (`population`), probe count (`seekers`) and `smallest` member.

    Buckets with a single member or no probes are dropped. `split_cost` estimates the total number
    of elements that the sub-buckets would hold.
    """
    prefix_length_sql = (
        f"greatest(floor(size * {float(1 - threshold)}D) - skipped + 1, 1)"
    )
    bucket_stats = members.groupBy("bucket").agg(
        expr("count(*) AS population"),
        expr("count_if(seeking) AS seekers"),
        F.min(struct(*_SIGNATURE_COLUMNS)).alias("smallest"),
        expr(f"sum({prefix_length_sql} * size(rest)) AS split_cost"),
    )
    return join_aggregate(
        members, bucket_stats.filter("population > 1 AND seekers > 0"), "bucket"
    )


def _mark_matched(members: DataFrame, matches: DataFrame) -> DataFrame:
    """Set `seeking` to false for members that already have a match."""
    matched_ids = broadcast_if_small(matches.selectExpr("set_id", "true AS settled"))
    joined = members.join(matched_ids, "set_id", "left")
    return joined.withColumn("seeking", expr("seeking AND settled IS NULL")).drop(
        "settled"
    )


def _find_top_candidates(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return probes that have `candidates` in a bucket, with the top one as `other_set_id`."""
    rank_sql = "shiftleft(1000000L * differing div (size + other_size), 32) + other_lot"
    return (
        _generate_candidate_pairs(members.filter("seeking"), members, threshold)
        .groupBy("bucket", "split_cost", *_SIGNATURE_COLUMNS)
        .agg(
            expr("count(*) AS candidates"),
            expr(f"min_by(other_set_id, {rank_sql}) AS other_set_id"),
        )
    )


def _find_unresolved_probes(probes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return unmatched probes with candidates left, flagging buckets cheaper to `split`."""
    probes = _mark_matched(
        probes.withColumn("seeking", expr("candidates > 1")), matches
    ).filter("seeking")
    bucket_candidates = F.sum("candidates").over(Window.partitionBy("bucket"))
    return probes.withColumn("split", bucket_candidates * PAIR_COST > col("split_cost"))


def _split_buckets(
    members: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the sub-bucket members, and the members of buckets where splitting would add work.

    A pair belongs to the sub-bucket of its first shared element that is not common to all members.
    Pairs without such an element need no sub-bucket, since the smallest member is then also a match.
    """
    num, den = threshold.as_integer_ratio()
    min_match_size_sql = (
        f"greatest(smallest.size, ({num} * size + {den - 1}) div {den})"
    )
    min_overlap_sql = (
        f"({num} * (size + {min_match_size_sql}) + {num + den - 1}) div {num + den}"
    )
    prefix_sql = "slice(rest, 1, int(greatest(size - needed - skipped + 1, 0)))"
    split_members = scratch_table(
        _sort_elements_by_frequency(
            members.selectExpr("* EXCEPT (smallest)", f"{min_overlap_sql} AS needed")
        )
        .selectExpr("*", f"posexplode({prefix_sql}) AS (i, first)")
        .filter("first.count > 1")
        .selectExpr(
            "bucket AS parent",
            "double(seekers) * population AS parent_work",
            "xxhash64(bucket, first.element) AS bucket",
            "set_id",
            "size",
            "lot",
            "mask",
            "seeking",
            "skipped + i AS skipped",
            "slice(rest.element, i + 2, size) AS rest",
        )
    )
    pair_count = expr("count_if(seeking) * (count(*) - 1D) AS pairs")
    sub_bucket_costs = split_members.groupBy("parent", "parent_work", "bucket").agg(
        pair_count
    )
    total_costs = sub_bucket_costs.groupBy("parent", "parent_work").agg(
        expr("sum(pairs) AS work")
    )
    dense_buckets = broadcast_if_small(
        total_costs.filter("work > parent_work").select("parent")
    )
    return (
        join_aggregate(split_members, dense_buckets, "parent", "left_anti").drop(
            "parent", "parent_work"
        ),
        join_aggregate(members, dense_buckets.toDF("bucket"), "bucket", "left_semi"),
    )


def _sort_elements_by_frequency(members: DataFrame) -> DataFrame:
    """Convert `rest` to (`count`, `element`) structs sorted by frequency within the bucket.

    Elements common to all members are dropped. Members are shuffled by bucket and slice before
    being exploded, along with one row per element weighted by its count in the other slices.
    """
    members = members.withColumn(
        "slice",
        expr(f"pmod(lot, (population + {SLICE_MEMBERS - 1}) div {SLICE_MEMBERS})"),
    )
    bucket_frequency = F.sum("count").over(Window.partitionBy("element", "bucket"))
    other_slice_counts = (
        members.filter(f"population > {SLICE_MEMBERS}")
        .selectExpr("bucket", "slice", "explode(rest) AS element")
        .groupBy("bucket", "slice", "element")
        .count()
        .withColumn("weight", bucket_frequency - col("count"))
        .filter("weight > 0")
        .selectExpr("bucket", "slice", "array(element) AS rest", "weight")
    )
    total_weight = F.sum("weight").over(
        Window.partitionBy("element", "bucket", "slice")
    )
    return (
        members.withColumn("weight", lit(1))
        .unionByName(other_slice_counts, allowMissingColumns=True)
        .repartition("bucket", "slice")
        .selectExpr("* EXCEPT (rest)", "explode(rest) AS element")
        .withColumn("count", total_weight)
        .filter("set_id IS NOT NULL AND count < population")
        .groupBy("set_id", *members.drop("set_id", "rest").columns)
        .agg(expr("sort_array(collect_list(struct(count, element))) AS rest"))
    )


def _generate_candidate_pairs(
    probes: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each probe with the members of its bucket that pass the prefilter."""
    candidates = members.selectExpr(
        "bucket", *(f"{name} AS other_{name}" for name in _SIGNATURE_COLUMNS)
    )
    pairs = probes.select("bucket", "split_cost", *_SIGNATURE_COLUMNS).join(
        candidates, "bucket"
    )
    return _prefilter_pairs(pairs, threshold)


def _pair_with_smallest(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each member with the smallest set in its bucket, if the pair passes the prefilter."""
    pairs = members.selectExpr(
        "*", *(f"smallest.{name} AS other_{name}" for name in _SIGNATURE_COLUMNS)
    )
    return _prefilter_pairs(pairs, threshold).select("set_id", "other_set_id")


def _prefilter_pairs(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Prune pairs that are guaranteed to have too many `differing` elements.

    The Hamming distance between the masks and the difference in size are both lower bounds on the
    size of the symmetric difference.
    """
    num, den = threshold.as_integer_ratio()
    min_difference = expr(
        "greatest(bit_count(mask ^ other_mask), abs(size - other_size))"
    )
    return pairs.withColumn("differing", min_difference).filter(
        f"{num + den}L * differing <= {den - num}L * (size + other_size) AND set_id != other_set_id"
    )


def _merge_best_matches(
    matches: DataFrame,
    pairs: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    many_per_set: bool = False,
) -> DataFrame:
    """Verify `pairs` and merge them into `matches`, keeping the best match per set.

    Only sets that appear in a pair are joined. With `many_per_set` they are broadcast if small,
    since a shuffle would copy them once per pair.
    """
    pairs, metrics = save_and_measure(
        _distinct_pairs(pairs), scratch_table, n="count(*)"
    )
    if not metrics["n"]:
        return matches
    paired_ids = pairs.selectExpr("explode(array(a, b)) AS set_id").distinct()
    sets = sets.select("set_id", "elements", "first_id")
    sets = sets.join(broadcast_if_small(paired_ids), "set_id", "left_semi")
    verified = _verify_pairs(
        pairs, broadcast_if_small(sets) if many_per_set else sets, threshold
    )
    verified = verified.unionByName(matches)
    return scratch_table(
        last_per_key(verified, ["set_id"], ["similarity", "partner_id"])
    )


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate unordered candidate pairs, returning their set IDs as `a` and `b`."""
    ordered_ids = [
        "least(set_id, other_set_id) AS a",
        "greatest(set_id, other_set_id) AS b",
    ]
    return pairs.selectExpr(*ordered_ids).distinct()


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep pairs whose exact Jaccard similarity meets `threshold`, with one row per direction."""
    for side in "ab":
        side_columns = [
            f"set_id AS {side}",
            f"elements AS {side}_elements",
            f"first_id AS {side}_id",
        ]
        pairs = pairs.join(sets.selectExpr(*side_columns), side)
    return (
        pairs.withColumn(
            "shared", expr("size(array_intersect(a_elements, b_elements))")
        )
        .withColumn("together", expr("size(a_elements) + size(b_elements) - shared"))
        .filter(f"shared * {threshold.denominator} >= together * {threshold.numerator}")
        .selectExpr(
            "stack(2, a, b_id, b, a_id) AS (set_id, partner_id)",
            "shared / together AS similarity",
        )
    )
