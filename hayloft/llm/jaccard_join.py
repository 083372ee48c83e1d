"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Pivot-based partitioning cannot separate unrelated documents because they are all equidistant.
Two lossless filters therefore run first: candidate screening drops documents that cannot have a
match, and prefix filtering assigns the rest to regions of documents that share one of their rarest
shingles. The metric join then runs within each region on the deduplicated shingle sets.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.llm.expressions import broadcast_if_small, text_or_empty
from hayloft.llm.metric_join import join_regions
from hayloft.llm.shingles import screen_candidates, shingle_set
from hayloft.llm.workers import ship_library
from hayloft.operators.components import connected_components
from hayloft.scratch import Workspace, materialize


def near_duplicate_groups(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_size: int = 5,
    region_capacity: int = 256,
    pivots: int = 4,
) -> DataFrame:
    """Group near duplicates, returning `n_shingles`, `component_id` and `n_links` per `doc_id`.

    Two documents match if the Jaccard similarity of their shingle sets is at least `similarity`.
    `n_links` is a document's number of matches, and `component_id` is the smallest id in its
    connected component, including its own. Shingles are compared by 64-bit hash. `region_capacity`
    (the number of documents compared per task) and `pivots` only affect performance.

    Null texts and texts without words have no shingles and no matches. Rows with a null id are
    dropped. If several rows share an id, the one with the most shingles is used.
    """
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    texts = docs.select("doc_id", text_or_empty().alias("text")).dropna(
        subset=["doc_id"]
    )
    ship_library(docs.sparkSession)
    with Workspace(docs.sparkSession) as workspace:
        screened = screen_candidates(workspace, texts, shingle_size, threshold)
        doc_digests, shingle_sets = _deduplicate_shingle_sets(
            workspace, texts, screened.filter("may_link"), shingle_size
        )
        regions = _assign_initial_regions(workspace, shingle_sets, threshold)
        matches = join_regions(workspace, regions, threshold, region_capacity, pivots)
        components = connected_components(matches, "id", "leader").toDF(
            "id", "component_id"
        )
        link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
        set_summary = workspace.keep(
            shingle_sets.select("id", "digest", "copies")
            .join(link_counts, "id", "left")
            .join(components, "id", "left")
        )
        return materialize(
            screened.join(
                doc_digests.join(set_summary, "digest"), "doc_id", "left"
            ).select(
                "doc_id",
                "n_shingles",
                F.coalesce("component_id", "id", "doc_id").alias("component_id"),
                (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                    "n_links"
                ),
            )
        )


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, and rows with a null id."""
    groups = near_duplicate_groups(docs, similarity)
    duplicate_ids = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    duplicate_ids = broadcast_if_small(duplicate_ids, duplicate_ids.count())
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _deduplicate_shingle_sets(
    workspace: Workspace, texts: DataFrame, candidates: DataFrame, shingle_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate's `digest`, and each digest's `shingles`, `copies` and minimum `id`."""
    num_candidates = candidates.count()
    candidate_ids = broadcast_if_small(candidates.select("doc_id"), num_candidates)
    shingled = workspace.keep(
        texts.join(candidate_ids, "doc_id", "left_semi")
        .select("doc_id", shingle_set(F.col("text"), shingle_size).alias("set"))
        .select("doc_id", "set.*", F.size("set.shingles").alias("size"))
    )
    largest_set_digest = F.max(F.struct("size", "digest"))["digest"]
    doc_digests = workspace.keep(
        shingled.groupBy("doc_id").agg(largest_set_digest.alias("digest"))
    )
    representatives = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    shingle_sets = shingled.join(
        broadcast_if_small(representatives, num_candidates), ["doc_id", "digest"]
    )
    # Avoid shuffling the shingle arrays unless there are duplicate ids.
    if shingled.count() > num_candidates:
        shingle_sets = shingle_sets.dropDuplicates(["doc_id"])
    shingle_sets = workspace.keep(shingle_sets.withColumnRenamed("doc_id", "id"))
    workspace.release(shingled)
    return doc_digests, shingle_sets


def _assign_initial_regions(
    workspace: Workspace, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Use prefix filtering to assign each shingle set to every region that may contain a match.

    Shingles are sorted by ascending frequency. A set's prefix length is the number of its shingles
    that a match may lack, plus one, so the first shingle two matching sets share is in both
    prefixes. A shingle's `anchor` is the smallest id with that shingle in its prefix, and sets that
    share an anchor form a region.
    """
    occurrences = shingle_sets.select(
        "id", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = workspace.keep(
        occurrences.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    max_unmatched = F.expr(
        f"size * {threshold.denominator - threshold.numerator}L div {threshold.denominator}"
    )
    # Shingles that occur only once sort first: they use up prefix slots but need not be listed.
    prefix_length = (
        max_unmatched.cast("int") + 1 - (F.col("size") - F.size("by_rarity"))
    )
    prefixes = workspace.keep(
        occurrences.join(shared_shingles, "shingle")
        .groupBy("id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias(
                "by_rarity"
            )
        )
        .filter(prefix_length > 0)
        .select(
            "id",
            F.explode(F.slice("by_rarity.shingle", 1, prefix_length)).alias("shingle"),
        )
    )
    anchors = workspace.keep(
        prefixes.groupBy("shingle")
        .agg(F.min("id").alias("anchor"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    region_keys = F.sort_array(F.collect_set("anchor")).cast("array<string>")
    regions = workspace.keep(
        prefixes.join(anchors, "shingle")
        .groupBy("id")
        .agg(region_keys.alias("regions"))
    )
    workspace.release(shared_shingles, prefixes, anchors)
    assigned_ids = broadcast_if_small(regions.select("id"), regions.count())
    earlier_regions = F.slice("regions", 1, F.col("place")).alias("earlier")
    return (
        shingle_sets.join(assigned_ids, "id", "left_semi")
        .join(regions, "id")
        .select("*", F.posexplode("regions").alias("place", "region"))
        .select("id", "shingles", "copies", "region", earlier_regions)
    )
