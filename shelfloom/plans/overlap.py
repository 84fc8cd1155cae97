"""Exact set similarity joins that avoid generating every pair that shares a popular item.

Sets are given as distinct ``owner, item`` rows and are never collected into arrays, so one set may
be as large as the dataset. The input is read several times, so it should be staged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.plans.components import connected_components
from shelfloom.plans.joins import skew_join, union_all
from shelfloom.plans.ordering import number_rows, top_k
from shelfloom.plans.staging import Staged, stage, stage_with_metrics
from shelfloom.plans.tasks import Tasks

PAIR_KEY = ["owner1", "owner2"]

# An item with more owners than this is *popular*. Rarer items are cheaper to join on directly
# than to prefix-filter.
RARE_ITEM_OWNERS = 32
# An item with more owners than this is *common*. Its owners are joined in tiles of this size.
TILE_OWNERS = 1000
# An item with up to this multiple of RARE_ITEM_OWNERS owners is *listed* (its owners are collected
# into a posting list), unless it is common.
_LISTED_FACTOR = 8
# Number of leaders a set is compared with before it is paired with the sets not yet connected to it.
LEADERS_TRIED = 8
# Prevents floating-point error in fractional thresholds from raising a bound to the next integer.
_EPSILON = 1e-9


def overlapping_pairs(
    members: DataFrame,
    *,
    min_shared: int = 1,
    min_jaccard: float = 0.0,
    min_size: int = 1,
) -> DataFrame:
    """Return one ``owner1, owner2, size1, size2, shared`` row per pair that meets all thresholds.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). A set that requires an overlap
    of ``t`` can exclude its ``t - 1`` most popular items (the suffix) and still match each partner
    on a remaining item (the prefix). Candidate pairs are generated from prefixes only, and suffix
    items are then looked up for the candidates that can still qualify. An item in a third of all
    sets therefore generates no candidates, but still counts toward every overlap. The smaller set
    of a pair must share a larger fraction of its items, so it can use a shorter prefix (Xiao, Wang,
    Lin and Yu, WWW 2008).

    Without ``min_jaccard``, prefix filtering prunes little, so listed items are counted directly.
    """
    if not min_jaccard:
        return _pairs_by_count(members, min_shared, min_size)

    def compute_min_overlap(fraction: float) -> Column:
        return F.greatest(
            F.lit(min_shared), F.ceil(F.col("size") * fraction - _EPSILON)
        )

    sizes = set_sizes(members).filter(F.col("size") >= max(min_size, min_shared))
    smaller_min_overlap = compute_min_overlap(2 * min_jaccard / (1 + min_jaccard))
    owners = sizes.withColumns(
        {
            "needed": smaller_min_overlap,
            "spare1": smaller_min_overlap - 1,
            "spare2": compute_min_overlap(min_jaccard) - 1,
        }
    )
    return _find_qualifying_pairs(
        _with_popularity(members, _popular_items(members)), owners, min_jaccard
    )


def containment_links(
    members: DataFrame, sizes: DataFrame, *, min_shared: int, min_containment: float
) -> DataFrame:
    """Return enough ``owner1, owner2`` edges to preserve the match graph's connected components.

    Two sets match if their overlap is at least ``min_shared`` and at least ``min_containment`` of
    the smaller of their ``sizes``. Each set is first compared with a few leaders (representative
    owners) of its popular items. For each item, owners in the largest resulting component are not
    paired with each other again, so the cost of a large cluster is roughly linear, not quadratic.
    """
    min_overlap = F.greatest(
        F.lit(min_shared), F.ceil(F.col("size") * min_containment - _EPSILON)
    )
    suffix_limits = {"spare1": min_overlap - 1, "spare2": F.lit(min_shared - 1)}
    owners = sizes.withColumns({"needed": min_overlap, **suffix_limits})
    popular_items = _popular_items(members)
    enriched = _with_popularity(members, popular_items)
    if not popular_items.count:
        return _find_qualifying_pairs(enriched, owners).select(*PAIR_KEY)
    popular_members = stage(
        skew_join(enriched.filter(F.isnotnull("popularity")), sizes, "owner")
    )
    leader_pairs = with_pair_overlap(_with_leaders(popular_members), members).select(
        *PAIR_KEY, "shared"
    )
    sized_pairs = with_sizes(leader_pairs, sizes).withColumn(
        "size", F.least("size1", "size2")
    )
    edges = stage(sized_pairs.filter(F.col("shared") >= min_overlap).select(*PAIR_KEY))
    flagged = _mark_largest_component(popular_members, edges).select(*enriched.columns)
    remaining_pairs = _find_qualifying_pairs(
        stage(enriched.filter(F.isnull("popularity")).union(flagged)), owners
    )
    return edges.union(remaining_pairs.select(*PAIR_KEY))


def top_k_partners(members: DataFrame, k: int, *, min_shared: int = 1) -> DataFrame:
    """Return each set's top ``k`` partners by overlap as ``owner, rank, partner, shared``.

    Ties are broken by ascending ``partner``. Pairs that share a listed item are counted directly,
    and the rest are found through unlisted items. A combination of common items would still pair
    all of their owners, so two exact optimizations apply. First, a set with ``k`` partners from
    listed items uses the k-th overlap as a lower bound, which shortens its prefix. Second, among
    owners with identical common items, only the first ``k + 1`` (*leaders*) can rank on those items
    alone. The others (*followers*) find partners through their remaining items and inherit the
    first leader's top partners on the common items.
    """
    pairs, unlisted, eligible_owners = _listed_pairs(members, min_shared)
    top_partners = _rank_partners(_to_bidirectional_pairs(pairs), k)
    if eligible_owners.count < 2:
        return top_partners
    top_partners = stage(top_partners)
    lower_bounds = top_partners.filter(F.col("rank") == k).select(
        "owner", F.col("shared").alias("assured")
    )
    remaining = stage(skew_join(unlisted, eligible_owners.as_lookup(), "owner", "semi"))
    candidates = _candidate_partners(
        remaining, lower_bounds, k, min_shared
    ).unionByName(top_partners.drop("rank"))
    return _rank_partners(
        candidates.groupBy("owner", "partner").agg(F.max("shared").alias("shared")), k
    )


def _candidate_partners(
    members: DataFrame, lower_bounds: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return candidate partners as ``owner, partner, shared``.

    Includes all of a set's top ``k`` partners whose overlap reaches its lower bound, ``assured``.
    """
    popular_items = _popular_items(members)
    enriched = _with_popularity(members, popular_items)
    sizes = set_sizes(members)
    if popular_items.metrics["common"] < min_shared:
        suffix_limit = F.lit(min_shared - 1)
        owners = sizes.withColumns(
            {"needed": suffix_limit + 1, "spare1": suffix_limit, "spare2": suffix_limit}
        )
        return _to_bidirectional_pairs(_find_qualifying_pairs(enriched, owners))
    common = enriched.filter(F.col("popularity") > TILE_OWNERS)
    inherited = stage(_partners_of_followers(common, k, min_shared))
    followers = inherited.groupBy("owner").agg(F.max("shared").alias("followed"))
    min_overlap = F.greatest("assured", F.lit(min_shared))
    owners = (
        sizes.join(followers, "owner", "left")
        .join(lower_bounds, "owner", "left")
        .withColumns(
            {
                "needed": min_overlap,
                "spare1": F.greatest(min_overlap - 1, "followed"),
                "spare2": F.greatest(F.lit(min_shared - 1), "followed"),
            }
        )
    )
    return _to_bidirectional_pairs(
        _find_qualifying_pairs(enriched, owners)
    ).unionByName(inherited)


def with_pair_overlap(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``size1, size2, shared`` to the given ``owner1, owner2`` pairs.

    Only the smaller set of a pair is expanded, so a very large set adds no extra cost per pair.
    """
    first_is_smaller = F.col("size1") <= F.col("size2")
    sides = {
        "smaller": F.when(first_is_smaller, F.col("owner1")).otherwise(F.col("owner2")),
        "larger": F.when(first_is_smaller, F.col("owner2")).otherwise(F.col("owner1")),
    }
    sized_pairs = stage(with_sizes(pairs, set_sizes(members)).withColumns(sides))
    distinct_pairs = sized_pairs.select(*sides).distinct().toDF(*PAIR_KEY)
    counts = _count_held_by_second(distinct_pairs, members, members).toDF(
        *sides, "shared"
    )
    return (
        sized_pairs.join(counts, list(sides), "left").fillna(0, ["shared"]).drop(*sides)
    )


def set_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("owner").agg(F.count("*").alias("size"))


def set_digest() -> Column:
    """Return an aggregate that fingerprints a set: two independent 64-bit digests and the size."""
    return F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2)), F.count("*")
    )


def with_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``size1`` and ``size2`` from ``owner, size`` rows, using 0 for missing owners."""
    for side in "12":
        pairs = skew_join(
            pairs, sizes.toDF(f"owner{side}", f"size{side}"), f"owner{side}", "left"
        )
    return pairs.fillna(0, ["size1", "size2"])


def _with_leaders(crowded: DataFrame) -> DataFrame:
    """Pair each owner with the most frequent leaders of its items.

    An item's leaders are the owner with the smallest set and an owner sampled by hash.
    """
    sample_hash = F.xxhash64("owner", "item")
    smallest, sampled = (
        F.min(F.struct(*keys, "owner")).owner
        for keys in (["size", sample_hash], [sample_hash])
    )
    leaders = crowded.groupBy("item").agg(F.array(smallest, sampled).alias("leaders"))
    leader_pairs = (
        skew_join(crowded, leaders, "item")
        .select("owner", F.explode("leaders"))
        .toDF(*PAIR_KEY)
    )
    pair_counts = (
        leader_pairs.filter(F.col("owner1") != F.col("owner2"))
        .groupBy(*PAIR_KEY)
        .count()
    )
    order = [F.desc("count"), F.xxhash64(*PAIR_KEY)]
    return top_k(
        pair_counts, LEADERS_TRIED, within=["owner1"], order=order, rank="rank"
    ).select(*PAIR_KEY)


def _mark_largest_component(crowded: DataFrame, edges: DataFrame) -> DataFrame:
    """Flag as ``inside`` the largest group of each item's owners in one connected component."""
    components = connected_components(edges).toDF("owner", "root")
    root = F.ifnull("root", "owner")
    labeled = stage(
        skew_join(crowded, components, "owner", "left").withColumn("root", root)
    )
    component_sizes = labeled.groupBy("item", "root").count()
    largest = component_sizes.groupBy("item").agg(
        F.max(F.struct("count", "root")).alias("largest")
    )
    component_cols = {
        "inside": F.col("root") == F.col("largest.root"),
        "insiders": F.col("largest.count"),
    }
    return skew_join(labeled, largest, "item").withColumns(component_cols)


def _partners_of_followers(common: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return ``owner, partner, shared`` for each follower's top ``k`` by ``common`` items alone."""
    digests = stage(
        common.groupBy("owner")
        .agg(set_digest().alias("kind"), F.count("*").alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )
    leaders = stage(
        top_k(digests, k + 1, within=["kind"], order=["owner"], rank="place")
    )
    leader_items = stage(skew_join(common, leaders, "owner", "left_semi"))
    followers = stage(
        digests.select("owner", "kind").join(leaders, "owner", "left_anti")
    )
    follower_digests = followers.select("kind").distinct()
    first_leaders = (
        leaders.filter(F.col("place") == 1)
        .join(follower_digests, "kind")
        .select("owner", "kind")
    )
    # Only these first leaders probe for partners. The others get an unreachable overlap threshold.
    min_overlap = F.nvl2("kind", F.lit(min_shared), F.col("size") + 1)
    owners = (
        leaders.select("owner", F.col("shared").alias("size"))
        .join(first_leaders, "owner", "left")
        .withColumns(
            {
                "needed": min_overlap,
                "spare1": min_overlap - 1,
                "spare2": F.lit(min_shared - 1),
            }
        )
    )
    leader_pairs = _to_bidirectional_pairs(
        _find_qualifying_pairs(
            _with_popularity(leader_items, _popular_items(leader_items)), owners
        )
    )
    top_partners = _rank_partners(
        leader_pairs.union(leaders.select("owner", "owner", "shared")), k
    )
    partners_by_digest = top_partners.join(first_leaders, "owner").select(
        "kind", "partner", "shared"
    )
    return skew_join(followers, partners_by_digest, "kind").drop("kind")


def _listed_pairs(
    members: DataFrame, min_shared: int, min_size: int = 1
) -> tuple[DataFrame, DataFrame, Staged]:
    """Find the pairs that share at least ``min_shared`` items, including a listed item.

    Returns the pairs (smaller set first), the member rows of unlisted items, and the owners with at
    least ``min_shared`` unlisted items. Each owner in a posting list receives only the codes of the
    larger sets, so a pair is counted in the partition where it is exploded and a very large set
    receives almost no data.
    """
    tasks = Tasks.of(members)
    max_owners = min(_LISTED_FACTOR * RARE_ITEM_OWNERS, TILE_OWNERS)
    hot_items = stage_with_metrics(
        members.groupBy("item").count().filter(F.col("count") > max_owners)
    )
    flagged = skew_join(
        members.select("owner", "item"), hot_items.as_lookup(), "item", "left"
    )
    unlisted = stage(flagged.filter(F.isnotnull("count")).select("owner", "item"))
    owners = stage(
        flagged.groupBy("owner")
        .agg(F.count("*").alias("size"), F.count("count").alias("unlisted"))
        .filter(F.isnotnull("owner") & (F.col("size") >= max(min_size, min_shared)))
        .orderBy("size", "owner")
        .withColumn("code", F.monotonically_increasing_id())
    )
    listed = flagged.filter(F.isnull("count") & F.isnotnull("item"))
    encoded = skew_join(listed, owners, "owner").select("item", "code", "unlisted")
    posting_list = F.sort_array(F.collect_list(F.struct("code", "unlisted"))).alias(
        "list"
    )
    larger_codes = F.slice("codes", F.col("at") + 2, F.size("codes")).alias("larger")
    partner_lists = (
        tasks.by(encoded, "item")
        .groupBy("item")
        .agg(posting_list)
        .select(
            F.col("list.code").alias("codes"), F.posexplode("list").alias("at", "own")
        )
        .filter(F.col("at") + 1 < F.size("codes"))
        .select(F.col("own.code").alias("code1"), "own.unlisted", larger_codes)
    )
    listed_overlaps = (
        tasks.by(partner_lists, "code1")
        .withColumn("code2", F.explode_outer("larger"))
        .groupBy("code1", "code2", "unlisted")
        .agg(F.count("*").alias("met"))
        .filter(F.col("met") + F.col("unlisted") >= min_shared)
    )
    for side in "12":
        listed_overlaps = skew_join(
            listed_overlaps,
            owners.toDF(*(name + side for name in owners.columns)),
            f"code{side}",
        )
    max_unlisted_overlap = F.least("unlisted1", "unlisted2").alias("unseen")
    listed_overlaps = listed_overlaps.select(
        *PAIR_KEY, "size1", "size2", "met", max_unlisted_overlap
    )
    candidates = stage(
        listed_overlaps.filter(F.col("met") + F.col("unseen") >= min_shared)
    )
    unlisted_overlaps = _count_held_by_second(
        candidates.filter(F.col("unseen") > 0), unlisted, unlisted
    )
    overlap = (F.col("met") + F.zeroifnull("shared")).alias("shared")
    pairs = candidates.join(unlisted_overlaps, PAIR_KEY, "left").select(
        *PAIR_KEY, "size1", "size2", overlap
    )
    eligible_owners = stage_with_metrics(
        owners.filter(F.col("unlisted") >= min_shared).select("owner", "size")
    )
    return pairs.filter(F.col("shared") >= min_shared), unlisted, eligible_owners


def _pairs_by_count(members: DataFrame, min_shared: int, min_size: int) -> DataFrame:
    """Combine the pairs that share a listed item with those that qualify on unlisted items alone."""
    pairs, unlisted, eligible_owners = _listed_pairs(members, min_shared, min_size)
    if eligible_owners.count < 2:
        return pairs
    suffix_limit = F.lit(min_shared - 1)
    owners = eligible_owners.rows.withColumns(
        {"needed": suffix_limit + 1, "spare1": suffix_limit, "spare2": suffix_limit}
    )
    unlisted_pairs = _find_qualifying_pairs(
        _with_popularity(unlisted, _popular_items(unlisted)), owners
    )
    grouped = pairs.unionByName(unlisted_pairs).groupBy(*PAIR_KEY, "size1", "size2")
    return grouped.agg(F.max("shared").alias("shared"))


def _to_bidirectional_pairs(pairs: DataFrame) -> DataFrame:
    directions = [
        F.struct(F.col(src).alias("owner"), F.col(dst).alias("partner"))
        for src, dst in (PAIR_KEY, PAIR_KEY[::-1])
    ]
    return pairs.select(F.inline(F.array(*directions)), "shared")


def _rank_partners(partners: DataFrame, k: int) -> DataFrame:
    ranked = top_k(
        partners, k, within=["owner"], order=[F.desc("shared"), "partner"], rank="rank"
    )
    return ranked.select("owner", "rank", "partner", "shared")


def _popular_items(members: DataFrame) -> Staged:
    """Stage the popular items with a ``standing`` sort key, ordered by popularity and then value."""
    popularity = F.col("popularity")
    items = members.groupBy("item").agg(F.count("*").alias("popularity"))
    common_count = F.count_if(popularity > TILE_OWNERS)
    ordered = items.filter(popularity > RARE_ITEM_OWNERS).orderBy("popularity", "item")
    sort_key = F.monotonically_increasing_id()
    return stage_with_metrics(
        ordered.withColumn("standing", sort_key), common=common_count
    )


def _with_popularity(members: DataFrame, popular_items: Staged) -> DataFrame:
    """Add the ``popularity`` and ``standing`` of popular items; both are null for other items.

    Also initializes ``inside`` to false and ``insiders`` to 0. These flag and count an item's
    owners that are already connected and so need not be paired with each other on that item.
    """
    enriched = skew_join(
        members.select("owner", "item"), popular_items.as_lookup(), "item", "left"
    )
    return enriched.withColumns({"inside": F.lit(False), "insiders": F.lit(0)})


def _find_qualifying_pairs(
    enriched: DataFrame, owners: DataFrame, min_jaccard: float = 0.0
) -> DataFrame:
    """Return the pairs that reach both the first owner's ``needed`` overlap and ``min_jaccard``.

    ``owners`` has the columns ``owner, size, needed, spare1, spare2``. The first owner of a pair is
    the one with the lower threshold, or the smaller set on ties. It excludes up to ``spare1``
    popular items from its prefix, and the second owner up to ``spare2``.
    """
    tagged = stage(
        skew_join(enriched, stage(_compute_cutoffs(enriched, owners)), "owner")
    )
    popular_members = tagged.filter(F.isnotnull("popularity"))

    def meets_thresholds(overlap: Column) -> Column:
        union_size = F.col("size1") + F.col("size2") - overlap
        return (overlap >= F.col("needed1")) & (
            overlap >= union_size * min_jaccard - _EPSILON
        )

    def build_sort_key(side: str) -> Column:
        return F.struct(
            *(F.col(name + side).alias(name) for name in ("needed", "size", "owner"))
        )

    # Any shared item missed by the prefix join is in the suffix of the owner with the lower cutoff.
    use_first_suffix = (F.col("cut1") <= F.col("cut2")).alias("by_first")
    max_suffix_overlap = F.when(
        use_first_suffix, F.least("held1", "popular2")
    ).otherwise(F.least("held2", "popular1"))
    prefix_overlaps = (
        _meetings(tagged)
        .filter(
            (build_sort_key("1") < build_sort_key("2"))
            & meets_thresholds(F.least("size1", "size2"))
        )
        .groupBy(
            *PAIR_KEY,
            "size1",
            "size2",
            "needed1",
            use_first_suffix,
            max_suffix_overlap.alias("unseen"),
        )
        .agg(F.count("*").alias("met"))
    )
    candidates = stage(
        prefix_overlaps.filter(meets_thresholds(F.col("met") + F.col("unseen")))
    )
    unverified = candidates.filter(F.col("unseen") > 0)
    swapped_owners = {"owner1": F.col("owner2"), "owner2": F.col("owner1")}
    suffix_overlaps = _count_held_by_second(
        unverified.filter("by_first"),
        popular_members.filter(_is_held("1")),
        popular_members,
    ).unionByName(
        _count_held_by_second(
            unverified.filter("NOT by_first").withColumns(swapped_owners),
            popular_members.filter(_is_held("2")),
            popular_members,
        ).withColumns(swapped_owners)
    )
    overlap = (F.col("met") + F.zeroifnull("shared")).alias("shared")
    pairs = candidates.join(suffix_overlaps, PAIR_KEY, "left").select(
        *PAIR_KEY, "size1", "size2", overlap, "needed1"
    )
    return pairs.filter(meets_thresholds(F.col("shared"))).drop("needed1")


def _compute_cutoffs(enriched: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute each owner's ``popular`` item count and its prefix cutoff for each join side.

    ``cut`` is the ``standing`` at which the suffix starts, and ``held`` is the suffix length.
    """
    popular_members = stage(
        enriched.filter(F.isnotnull("standing")).select("owner", "standing")
    )
    ranked = number_rows(
        popular_members, "place", within=["owner"], order=[F.desc("standing")]
    )
    agg_exprs = [F.count("standing").alias("popular")]
    for side in "12":
        suffix_sort_key = F.when(
            F.col("place") <= F.col(f"spare{side}"), F.col("standing")
        )
        agg_exprs += [
            F.ifnull(F.min(suffix_sort_key), F.lit(2**63 - 1)).alias(f"cut{side}"),
            F.count(suffix_sort_key).alias(f"held{side}"),
        ]
    combined = union_all([skew_join(ranked, owners, "owner"), owners])
    return combined.groupBy("owner", "size", "needed").agg(*agg_exprs)


def _is_held(side: str) -> Column:
    return F.isnotnull("standing") & (F.col("standing") >= F.col(f"cut{side}"))


def _meetings(tagged: DataFrame) -> DataFrame:
    """Self-join owners on their prefix items, in tiles of bounded size.

    An item's ``inside`` owners go in its last tiles, which are not joined with each other.
    """
    counts = F.ifnull("popularity", F.lit(1)) - F.col("insiders"), F.col("insiders")
    outside_tiles, inside_tiles = (
        F.ceil(count / TILE_OWNERS).cast("int") for count in counts
    )
    is_inside = F.col("inside")
    owner_hash = F.hash("owner")
    tile = F.when(
        is_inside, outside_tiles + F.pmod(owner_hash, inside_tiles)
    ).otherwise(F.pmod(owner_hash, outside_tiles))
    fanout = F.when(is_inside, outside_tiles).otherwise(outside_tiles + inside_tiles)

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return tagged.filter(~_is_held(side)).select(
            *("item", f"cut{side}", f"held{side}"),
            *(
                F.col(name).alias(name + side)
                for name in ("owner", "size", "needed", "popular")
            ),
            tile.alias(f"tile{side}"),
            F.explode(F.when(fanout > 0, F.sequence(F.lit(0), fanout - 1))).alias(
                f"tile{other_side}"
            ),
        )

    return build_join_side("1", "2").join(
        build_join_side("2", "1"), ["item", "tile1", "tile2"]
    )


def _count_held_by_second(
    pairs: DataFrame, probe_members: DataFrame, members: DataFrame
) -> DataFrame:
    """For each pair, count the first owner's items in ``probe_members`` that the second also has."""
    items = probe_members.select(F.col("owner").alias("owner1"), "item")
    probes = skew_join(pairs.select(*PAIR_KEY), items, "owner1")
    matches = probes.join(
        members.select(F.col("owner").alias("owner2"), "item"), ["owner2", "item"]
    )
    return matches.groupBy(*PAIR_KEY).agg(F.count("*").alias("shared"))
