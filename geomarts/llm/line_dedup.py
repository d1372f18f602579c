"""Remove exact and near-duplicate lines across a corpus using only DataFrame operations.

Identical lines are deduplicated first and identified by a 64-bit hash, `id`. MinHash bands assign
the distinct lines to buckets, candidate pairs within a bucket are verified by exact Jaccard
similarity, and union-find groups the verified pairs into connected components. Only the earliest
line of each component is kept.

Bucket size is unbounded, so lines in a large bucket are compared only with a representative
(`leader`). This usually merges the bucket into one component. Otherwise, a lossless prefix filter
finds the pairs that could still connect two components.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.llm.line_signatures import MinHash
from geomarts.llm.tables import document_key, row_as_struct
from geomarts.llm.union_find import find_roots, union
from geomarts.operators.ranking import first_per_group
from geomarts.operators.screening import Screen
from geomarts.operators.skew import (
    PAIR_ROWS_PER_PART,
    size_aware_join,
    lookup_pair_attributes,
    many_to_many_join,
    repartition_fixed,
)
from geomarts.session import setting
from geomarts.sources.scratch import materialize

# Buckets up to this size use all-pairs comparison.
MAX_SMALL_BUCKET_SIZE = 6

# Narrow tables (a few numbers per row) are broadcast up to this row count and shuffled above it.
MOST_BROADCAST_ROWS = 1_000_000


def _trim_line(line: Column) -> Column:
    # Trimming a custom character set scans the whole line, so check for padding first.
    is_padded = (
        (F.ascii(line) <= 32)
        | F.endswith(line, F.lit("\t"))
        | F.endswith(line, F.lit("\r"))
    )
    return F.when(
        is_padded | line.endswith(" "), F.btrim(line, F.lit(" \t\r"))
    ).otherwise(line)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank `line`, with its `id`, document `key` and line `number`."""
    split_docs = docs.select(
        document_key().alias("key"), F.split("text", "\n").alias("lines")
    )
    return (
        split_docs.select("key", F.posexplode_outer("lines").alias("number", "line"))
        .withColumn("line", _trim_line(F.col("line")))
        .filter(F.col("line") != "")
        .withColumn("id", F.xxhash64("line"))
    )


def _materialize_hashes(rows: DataFrame) -> DataFrame:
    return materialize(rows, "uncompressed", dictionary=False)


def _join_materialized(
    rows: DataFrame, materialized: DataFrame, key: str, how: str
) -> DataFrame:
    return size_aware_join(rows, materialized, [key], how, MOST_BROADCAST_ROWS)


def _compute_signatures(docs: DataFrame, minhash: MinHash) -> DataFrame:
    # Generate one method per min aggregate so that each is small enough for the JVM to JIT-compile.
    # Every shingle looks up its line, so enlarge the aggregate's fast hash map to avoid collisions.
    spark = docs.sparkSession
    with (
        setting(
            spark, "spark.sql.codegen.aggregate.splitAggregateFunc.enabled", "true"
        ),
        setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000"),
        setting(spark, "spark.sql.codegen.aggregate.fastHashMap.capacityBit", "18"),
    ):
        lines = _explode_lines(docs)
        if not minhash.quick_first:
            return _materialize_hashes(minhash.signatures(lines))
        first_pass = _materialize_hashes(minhash.quick_signatures(lines))
        pending_ids = _materialize_hashes(
            first_pass.filter("bands IS NULL").select("id")
        )
        if pending_ids.isEmpty():
            return first_pass
        # Select the pending lines with a filter, so no text is shuffled regardless of their count.
        pending_lines, _ = Screen(pending_ids.toDF("hash")).split(lines, F.col("id"))
        second_pass = _materialize_hashes(
            minhash.signatures(pending_lines).join(pending_ids, "id")
        )
        return first_pass.dropna(subset="bands").union(second_pass)


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return `id`, `copies`, `band` and bucket `size` for each member of a multi-line bucket."""
    bands = signatures.select("id", "copies", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    return _materialize_hashes(
        _join_materialized(bands, _materialize_hashes(buckets), "band", "inner")
    )


def _assign_bucket_representatives(members: DataFrame) -> DataFrame:
    """Return the distinct (`leader`, `id`) pairs for lines in large buckets.

    A bucket's representative (`leader`) is its most frequent line, the likely source of the others.
    """
    large_buckets = members.filter(F.col("size") > MAX_SMALL_BUCKET_SIZE)
    priority = F.expr("shiftleft(least(copies, 4095), 50) + shiftrightunsigned(id, 14)")
    leaders = materialize(
        large_buckets.groupBy("band").agg(F.max_by("id", priority).alias("leader"))
    )
    assignments = _join_materialized(large_buckets, leaders, "band", "inner")
    return materialize(assignments.select("leader", "id").distinct())


def _initial_candidate_pairs(members: DataFrame, assignments: DataFrame) -> DataFrame:
    small_buckets = members.filter(F.col("size") <= MAX_SMALL_BUCKET_SIZE)
    bucket_pairs = small_buckets.join(
        small_buckets.selectExpr("band", "id AS other"), "band"
    ).filter("id < other")
    leader_pairs = assignments.filter("id <> leader").selectExpr(
        "least(id, leader)", "greatest(id, leader)"
    )
    return bucket_pairs.select("id", "other").union(leader_pairs)


def _remaining_candidate_pairs(
    groups: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return all potentially similar pairs that share a `leader` but not a `component`.

    Uses prefix filtering: with each line's shingles sorted by ascending frequency, the first
    shingle shared by two similar lines must leave both with enough remaining shingles (`rest`) to
    reach the minimum overlap (Xiao et al., "Efficient similarity joins for near duplicate
    detection", 2008). Lines are joined to components before individual lines, so pairs within a
    component are never generated.
    """
    spans_components = F.min("component") != F.max("component")
    unresolved = groups.groupBy("leader").agg(
        F.count("*").alias("crowd"), spans_components.alias("split")
    )
    unresolved = materialize(unresolved.filter("split"))
    members = _join_materialized(groups, unresolved, "leader", "inner").join(
        texts, "id"
    )
    # Colocate each group's lines so that shingle counts are pre-aggregated before the shuffle.
    salt = F.pmod("id", F.ceil(F.col("crowd") / PAIR_ROWS_PER_PART))
    members = members.repartition("leader", salt).sortWithinPartitions("leader")
    sorted_shingles = F.sort_array(minhash.shingles("line")).alias("set")
    shingle_sets = _materialize_hashes(
        members.select("id", "component", "leader", "crowd", sorted_shingles)
    )
    shingles = shingle_sets.withColumn("size", F.size("set")).select(
        "*", F.posexplode("set").alias("smaller", "hash")
    )
    shingles = shingles.withColumn("shingle", F.xxhash64("leader", "hash")).drop("set")
    counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("uses"), spans_components.alias("split")
    )
    with_counts = _join_materialized(
        shingles, _materialize_hashes(counts.filter("uses > 1")), "shingle", "left"
    )

    size = F.col("size")
    other_size = F.col("other_size")
    remaining = F.col("rest")
    min_remaining = minhash.least_overlap(size, size * minhash.threshold)
    # Shingles in over half of a group's lines sort last, by hash, so most are pruned before sorting.
    is_common = F.zeroifnull("uses") * 2 > F.col("crowd")
    frequency = (
        F.when(is_common, F.col("crowd")).otherwise(F.col("uses")).alias("rarity")
    )
    frequency_window = Window.partitionBy("id", "leader").orderBy("rarity", "hash")
    prefixes = materialize(
        with_counts.filter(~is_common | (size - F.col("smaller") >= min_remaining))
        .select("*", frequency)
        .withColumn("rest", size + 1 - F.row_number().over(frequency_window))
        .filter(F.col("split") & (remaining >= min_remaining))
        .select("shingle", "id", "component", "size", "rest"),
        dictionary=False,
    )
    # The `other` line of a pair has the smaller set, so a shorter prefix is sufficient.
    other_prefixes = prefixes.filter(
        remaining >= minhash.least_overlap(size, size)
    ).toDF("shingle", "other", "other_component", "other_size", "other_rest")
    join_keys = ["shingle", "other_component", "other_size"]
    min_overlap = minhash.least_overlap(size, other_size)
    component_matches = many_to_many_join(
        prefixes, other_prefixes.select(join_keys).distinct(), ["shingle"]
    ).filter(
        (F.col("component") != F.col("other_component"))
        & (other_size <= size)
        & (remaining >= min_overlap)
    )
    pairs = many_to_many_join(
        materialize(component_matches, dictionary=False), other_prefixes, join_keys
    )
    return pairs.filter(F.col("other_rest") >= min_overlap).selectExpr(
        "least(id, other) AS id", "greatest(id, other) AS other"
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    text_pairs = lookup_pair_attributes(
        materialize(pairs.distinct()), texts, ["id", "other"]
    )
    compared = minhash.with_verdicts(
        repartition_fixed(text_pairs, "id", "other"), "left_line", "right_line"
    )
    return (
        materialize(compared.select("id", "other", "alike"))
        .filter("alike")
        .drop("alike")
    )


def _get_candidate_lines(
    docs: DataFrame, signatures: DataFrame, members: DataFrame
) -> DataFrame:
    """Return lines that have an exact duplicate or share a bucket. Only the latter keep `line`."""
    duplicate_ids = signatures.filter("copies > 1").selectExpr(
        "id", "false AS compared"
    )
    candidate_ids = duplicate_ids.union(members.selectExpr("id", "true")).groupBy("id")
    candidate_ids = _materialize_hashes(
        candidate_ids.agg(F.bool_or("compared").alias("compared"))
    )
    lines = _join_materialized(_explode_lines(docs), candidate_ids, "id", "inner")
    return materialize(
        lines.selectExpr(
            "id", "struct(key, number) AS place", "IF(compared, line, NULL) AS line"
        )
    )


def _build_components(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Build the union-find forest of near-duplicate lines."""
    assignments = _assign_bucket_representatives(members)
    forest = union(
        _verify_pairs(_initial_candidate_pairs(members, assignments), texts, minhash)
    )
    groups = materialize(find_roots(assignments, "id", forest, "component"))
    if not groups.isEmpty():
        edges = _verify_pairs(
            _remaining_candidate_pairs(groups, texts, minhash), texts, minhash
        )
        forest = union(
            find_roots(find_roots(edges, "id", forest), "other", forest), forest
        )
    return forest


def _with_removed_lines(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each `row` with its `lines` and the line numbers to drop (`removed`, null if none)."""
    signatures = _compute_signatures(docs, minhash)
    members = _get_bucket_members(signatures)
    candidates = _get_candidate_lines(docs, signatures, members)
    first_occurrences = materialize(first_per_group(candidates, ["id"], ["place"]))
    forest = _build_components(
        members, first_occurrences.select("id", "line").dropna(), minhash
    )

    grouped = find_roots(
        first_occurrences.drop("line"), "id", forest, "component"
    ).groupBy("component")
    canonical_lines = materialize(
        grouped.agg(F.min(F.struct("place", "id")).alias("first")).select("first.*")
    )
    removed_lines = (
        _join_materialized(
            candidates.drop("line"), canonical_lines.toDF("kept", "id"), "id", "left"
        )
        .filter("NOT place <=> kept")
        .groupBy(F.col("place.key").alias("key"))
        .agg(F.collect_set("place.number").alias("removed"))
    )
    # Only candidate lines can be removed, so their count bounds the total size of these sets.
    join_hint = (
        "broadcast" if candidates.count() <= MOST_BROADCAST_ROWS else "shuffle_hash"
    )
    return (
        docs.select(document_key().alias("key"), row_as_struct(docs).alias("row"))
        .join(removed_lines.hint(join_hint), "key", "left")
        .withColumn("lines", F.split("row.text", "\n"))
    )


def _cleaned_text() -> Column:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    rebuilt_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return F.when(F.isnull("removed"), F.col("row.text")).otherwise(rebuilt_text)


def dedup_lines(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, original `n_lines` and `n_removed` for each input row.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage
    returns. The earliest line of each component is kept, ordered by `doc_id` (nulls last) and then
    line number. Blank lines are always kept, and null text stays null with a line count of zero.
    Rows with the same `doc_id` and `text` are treated as one document and get the same result.
    Other columns are ignored.
    """
    return _with_removed_lines(docs, minhash).select(
        "row.doc_id",
        _cleaned_text().alias("text"),
        F.zeroifnull(F.array_size("lines")).alias("n_lines"),
        F.zeroifnull(F.array_size("removed")).alias("n_removed"),
    )


def drop_duplicate_lines(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines` and drop rows that lose all their non-blank lines."""
    return (
        _with_removed_lines(docs, minhash)
        .select(F.col("row").withField("text", _cleaned_text()).alias("row"), "removed")
        .filter(F.isnull("removed") | F.col("row.text").rlike(r"[^ \t\r\n]"))
        .select("row.*")
    )
