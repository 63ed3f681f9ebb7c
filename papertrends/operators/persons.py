"""Author name disambiguation: resolve author mentions to persons.

Spelling variants are normalized by parsing. Authors with the same name are distinguished by
*features*: the paper's co-authors and journal. Mentions are linked through shared features rather
than compared pairwise, so the cost per mention does not depend on how common the name is.

All of a person's mentions have the same short name (surname and initial), which serves as the
blocking key. The `namesakes` module resolves each block. Names that are too frequent for a block,
or that appear on papers with too many authors, are resolved with the same rules using joins, which
distribute a single name across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrends.functions.missing import is_non_empty
from papertrends.functions.names import parse_name, normalize_name
from papertrends.operators.blocks import repartition_by_block, per_block
from papertrends.operators.coauthors import authorships
from papertrends.operators.graph import with_components
from papertrends.operators.namesakes import RESOLVED_SCHEMA, resolve_block
from papertrends.operators.pairs import tiled_join
from papertrends.operators.skew import LookupTable, SaltedJoin, salted_join
from papertrends.schemas import PAPER_KEY
from papertrends.workspace import Staging

BLOCK_MENTIONS = 100_000
BLOCK_TEAM_SIZE = 5_000
MIN_GROUP_SIZE = 8

_PLACEHOLDERS = ("", "na", "n/a", "anonymous", "unknown")
_FULL_NAME = ["surname", "given"]
_SHORT_NAME = ["surname", "initial"]
_IS_SPELLED_OUT = "length(given) > 1"
_IS_INITIAL = "length(given) = 1"
_IS_IN_ONE_CASE = "name IN (upper(name), lower(name))"


def _get_author_mentions(
    authors: DataFrame, papers: DataFrame, staging: Staging
) -> DataFrame:
    """Return the parsed author mentions of stored papers, excluding placeholder names.

    Orphaned keys are usually few, so an anti join against them avoids shuffling the names.
    """
    orphan_keys = (
        authors.select(PAPER_KEY).distinct().join(papers, PAPER_KEY, "left_anti")
    )
    return (
        LookupTable(staging.pin(orphan_keys), PAPER_KEY)
        .join(authorships(authors.dropna(subset=PAPER_KEY)), ["name"], "left_anti")
        .withColumn("tidy", normalize_name("name"))
        .select(*PAPER_KEY, "name", F.inline(F.array(parse_name(F.col("tidy")))))
        .where((F.col("given") != "") | ~F.col("surname").isin(*_PLACEHOLDERS))
    )


def _paper_key_hash() -> Column:
    return F.xxhash64(*PAPER_KEY).alias("paper")


def _with_short_name_hash(mentions: DataFrame) -> DataFrame:
    with_initial = mentions.select(
        "*", _paper_key_hash(), F.expr("left(given, 1) AS initial")
    )
    return with_initial.withColumn("witness", F.xxhash64(*_SHORT_NAME))


def _get_paper_features(mentions: DataFrame, journals: DataFrame) -> DataFrame:
    """Return one row per `paper` and feature hash (`witness`).

    Group authors are excluded because they co-author too widely to be informative. Rows are
    clustered by paper so that partial aggregation reduces each paper to one row before a shuffle.
    """
    people = mentions.where("given != ''").selectExpr(
        "paper", "witness", "true AS is_person"
    )
    venues = journals.where(is_non_empty("name")).select(
        _paper_key_hash(), F.xxhash64(F.lower("name")), F.lit(False)
    )
    partitioned = people.union(venues).repartitionByRange("paper", "witness")
    return partitioned.distinct().sortWithinPartitions("paper")


def _merge_equivalent_features(fingerprints: DataFrame) -> DataFrame:
    """Keep one representative of features with identical paper sets, counting them in `weight`."""
    return fingerprints.groupBy("clue").agg(
        F.min("witness").alias("witness"), F.count("*").alias("weight")
    )


def _build_mention_features(
    mentions: DataFrame, paper_features: DataFrame, fingerprints: DataFrame
) -> DataFrame:
    """Return one row per person mention and feature fingerprint (`clue`).

    Short names that occur only once are skipped because there is nothing to match them against.
    """
    people = mentions.where("given != ''")
    feature_rows = salted_join(
        paper_features, _merge_equivalent_features(fingerprints), ["witness"], ["paper"]
    ).select("paper", F.struct("clue", "weight").alias("member"))
    repeated = (
        people.groupBy("witness")
        .count()
        .where("count > 1")
        .join(fingerprints, "witness")
    )
    mention_rows = salted_join(people, repeated, ["witness"], ["node"]).select(
        "paper", F.struct("node", *_FULL_NAME, "initial", "clue").alias("member")
    )
    sizes = paper_features.groupBy("paper").agg(F.count("*").alias("size"))
    by_paper = SaltedJoin(paper_features, ["paper"], ["member"])
    pairs = tiled_join(
        by_paper.join(mention_rows, sizes),
        by_paper.join(feature_rows, sizes),
        ["paper"],
    )
    mention_columns = (f"a.{column}" for column in ("node", *_FULL_NAME, "initial"))
    weight_excluding_self = "b.weight - int(a.clue = b.clue) AS weight"
    return pairs.selectExpr(*mention_columns, "b.clue", weight_excluding_self).where(
        "weight > 0"
    )


def _expand_initials(mentions: DataFrame, mention_features: DataFrame) -> DataFrame:
    """Expand each initial to the matching given name that shares the most features with it.

    Without shared features, an initial is expanded only if exactly one name matches. Choosing a
    single name prevents 'Lee, J.' from merging Jun Lee and Jae Lee into one person.
    """
    join_keys = [*_SHORT_NAME, "clue"]
    most_common_names = (
        mention_features.where(_IS_SPELLED_OUT)
        .groupBy(*join_keys, "given")
        .count()
        .groupBy(*join_keys)
        .agg(F.expr("min(struct(-count, given)).given AS option"))
    )
    best_matches = (
        salted_join(
            mention_features.where(_IS_INITIAL), most_common_names, join_keys, ["node"]
        )
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("votes"))
        .groupBy("node")
        .agg(F.expr("min(struct(-votes, option)).option AS by_clues"))
    )
    unambiguous_names = (
        mentions.where(_IS_SPELLED_OUT)
        .groupBy(*_SHORT_NAME)
        .agg(F.expr("if(min(given) = max(given), min(given), NULL) AS only_option"))
    )
    return (
        salted_join(mentions, unambiguous_names, _SHORT_NAME, ["node"], "left")
        .join(best_matches, "node", "left")
        .withColumn("abbreviated", F.expr(_IS_INITIAL))
        .withColumn("given", F.coalesce("by_clues", "only_option", "given"))
        .select("node", *PAPER_KEY, "name", *_FULL_NAME, "abbreviated")
    )


def _with_person(clustered: DataFrame) -> DataFrame:
    """Add `person`. A name is split only if several of its clusters have more than one paper.

    A single paper with new co-authors is far more likely by the same author than by a namesake.
    """
    paper_key = F.struct(*PAPER_KEY)
    ambiguous_names = (
        clustered.groupBy(*_FULL_NAME, "component")
        .agg((F.min(paper_key) != F.max(paper_key)).alias("established"))
        .groupBy(*_FULL_NAME)
        .agg((F.count_if("established") > 1).alias("has_namesakes"))
        .where("has_namesakes")
    )
    return salted_join(
        clustered, ambiguous_names, _FULL_NAME, ["node"], "left"
    ).withColumn(
        "person",
        F.expr("struct(surname, given, if(has_namesakes, component, -1) AS cluster)"),
    )


def _person_id(identity_sql: str) -> Column:
    return F.expr(f"left(sha2(to_json({identity_sql}), 256), 24) AS person_id")


def _resolve_with_joins(
    mentions: DataFrame,
    paper_features: DataFrame,
    fingerprints: DataFrame,
    staging: Staging,
) -> DataFrame:
    mentions = staging.pin(mentions.withColumn("node", F.monotonically_increasing_id()))
    papers = staging.pin(mentions.where("given != ''").select("paper").distinct())
    paper_features = staging.pin(
        LookupTable(papers, ["paper"]).join(paper_features, ["witness"], "left_semi")
    )
    mention_features = staging.pin(
        _build_mention_features(mentions, paper_features, fingerprints)
    )
    expanded = staging.pin(_expand_initials(mentions, mention_features))
    links = (
        mention_features.select("node", "clue")
        .join(expanded, "node")
        .select("node", F.xxhash64(*_FULL_NAME, "clue").alias("link"))
    )
    clustered = with_components(expanded, staging.pin(links), ["link"], staging)
    assigned = staging.pin(_with_person(clustered))

    name_sort_keys = f"abbreviated, {_IS_IN_ONE_CASE}, length(name), name"
    persons = assigned.groupBy("person").agg(
        _person_id("min(struct(api_name, api_id, surname, given))"),
        F.expr(f"min(struct({name_sort_keys})).name"),
        F.count_distinct(*PAPER_KEY),
    )
    persons = persons.toDF("person", "person_id", "person_name", "person_papers")
    return salted_join(assigned, persons, ["person"], ["node"]).select(
        *PAPER_KEY, "name", "person_id", "person_name", "person_papers"
    )


def _find_large_feature_groups(
    fingerprints: DataFrame, staging: Staging
) -> LookupTable:
    """Return a lookup of the features in large groups with identical paper sets.

    One representative per group carries the group's fingerprint and weight in `joint`. All other
    features are used as they are, so most features need no lookup entry.
    """
    groups = _merge_equivalent_features(fingerprints).where(
        f"weight >= {MIN_GROUP_SIZE}"
    )
    lookup = LookupTable(
        staging.pin(groups.withColumnRenamed("witness", "speaker")), ["clue"]
    )
    joint_sql = "if(witness = speaker, struct(clue, weight), NULL) AS joint"
    members = lookup.join(fingerprints, ["witness"]).selectExpr(
        "witness", "true AS in_group", joint_sql
    )
    return LookupTable(staging.pin(members), ["witness"])


def _resolve_in_blocks(
    mentions: DataFrame, paper_features: DataFrame, groups: LookupTable, blocks: int
) -> DataFrame:
    """Resolve mentions block by block.

    Each paper's features are collected into one row and replicated to its authors' blocks.
    """
    block = F.pmod("witness", F.lit(blocks)).cast("int")
    feature_columns = "concat(joint.clue, single) AS clues", "joint.weight AS weights"
    block_features = (
        groups.join(paper_features, ["paper"], "left")
        .groupBy("paper")
        .agg(
            F.collect_list("joint").alias("joint"),
            F.expr("collect_list(witness) FILTER (WHERE in_group IS NULL) AS single"),
            F.collect_set(F.when(F.col("is_person"), block)).alias("blocks"),
        )
        .selectExpr("explode(blocks) AS block", "paper", *feature_columns)
    )
    block_mentions = repartition_by_block(
        mentions.select(block.alias("block"), *PAPER_KEY, "name", *_FULL_NAME), blocks
    )
    block_mentions = _with_short_name_hash(block_mentions).withColumn(
        "one_case", F.expr(_IS_IN_ONE_CASE)
    )
    identity_sql = (
        "struct(first_api_name AS api_name, first_api_id AS api_id, surname, given)"
    )
    return per_block(
        block_mentions,
        repartition_by_block(block_features, blocks),
        resolve_block,
        RESOLVED_SCHEMA,
    ).select(
        *PAPER_KEY, "name", _person_id(identity_sql), "person_name", "person_papers"
    )


def resolve_authors(
    authors: DataFrame, papers: DataFrame, journals: DataFrame, staging: Staging
) -> DataFrame:
    """Return `person_id`, `person_name` and `person_papers` per stored paper and distinct name.

    The ID is a hash of the person's name and smallest paper key, so it is deterministic across
    runs. The name is one of their spellings, preferring unabbreviated and mixed-case variants.
    """
    mentions = _with_short_name_hash(
        staging.pin(_get_author_mentions(authors, papers, staging))
    )
    paper_features = staging.pin(_get_paper_features(mentions, journals))
    fingerprints = staging.pin(
        paper_features.groupBy("witness").agg(F.bit_xor("paper").alias("clue"))
    )

    large_papers = (
        paper_features.groupBy("paper")
        .count()
        .where(f"count > {BLOCK_TEAM_SIZE}")
        .select("paper")
    )
    large_paper_lookup = LookupTable(staging.pin(large_papers), ["paper"])
    frequent_names = (
        mentions.groupBy("witness").count().where(f"count > {BLOCK_MENTIONS}")
    )
    large_paper_features = large_paper_lookup.join(
        paper_features, ["witness"], "left_semi"
    )
    skewed_keys = staging.pin(
        frequent_names.select("witness")
        .union(large_paper_features.select("witness"))
        .distinct()
    )
    blocks = mentions.count() // BLOCK_MENTIONS + 1
    groups = _find_large_feature_groups(fingerprints, staging)
    if skewed_keys.isEmpty():
        return _resolve_in_blocks(mentions, paper_features, groups, blocks)

    skew_lookup = LookupTable(skewed_keys, ["witness"])
    salt_columns = ["paper", "name"]
    regular_mentions, skewed_mentions = (
        skew_lookup.join(mentions, salt_columns, how)
        for how in ("left_anti", "left_semi")
    )
    regular_features = large_paper_lookup.join(paper_features, ["witness"], "left_anti")
    block_results = _resolve_in_blocks(
        regular_mentions, regular_features, groups, blocks
    )
    return block_results.union(
        _resolve_with_joins(skewed_mentions, paper_features, fingerprints, staging)
    )
