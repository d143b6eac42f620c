"""Entity resolution for municipality names used as keys: homonyms and spelling variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    struct,
    substr,
    try_divide,
    when,
    xxhash64,
)

from panelmill.accounts import BRONZE_FARM_OUTPUT, KEY, filter_registered
from panelmill.functions.cells import normalize_entity
from panelmill.functions.numbers import is_valid_amount
from panelmill.functions.text import fold_name
from panelmill.operators.cleanse import typed_columns
from panelmill.operators.joins import join_null_safe, join_skewed
from panelmill.sources.lake import load
from panelmill.sources.scratch import materialize

SPELLING_KEY = ["uf", "nome_do_municipio"]


def find_homonyms(bronze: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Find names shared by multiple registered ids; return a row per name and id with its share of the name's total."""
    typed = bronze.where(col("nome_do_municipio") != "").select(
        "municipio_id", *typed_columns(BRONZE_FARM_OUTPUT)
    )
    valid_amount = when(is_valid_amount(col("pib")), col("pib"))
    by_id = (
        typed.groupBy("municipio", "municipio_id")
        .agg(F.sum(valid_amount).alias("pib"))
        .dropna(subset="pib")
    )
    registered = materialize(filter_registered(by_id, municipalities, "uf"))
    by_name = registered.groupBy("municipio").agg(
        count("*").alias("namesakes"), F.sum("pib").alias("name_total")
    )
    return join_skewed(
        registered,
        by_name.where(col("namesakes") > 1),
        "municipio",
        spread="municipio_id",
    ).select(
        "municipio",
        "municipio_id",
        "uf",
        "namesakes",
        "pib",
        try_divide("pib", "name_total").alias("share"),
    )


def homonym_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the names under which silver aggregates distinct municipalities."""
    return find_homonyms(
        load(spark, data_dir, "bronze_accounts"),
        load(spark, data_dir, "municipalities"),
    )


def merge_spellings(silver: DataFrame) -> DataFrame:
    """Sum output across names that differ only in accents and whitespace, and count the ``spellings`` in each sum.

    The canonical spelling is the one that appears in the most years, with ties broken lexicographically.
    """
    names = materialize(
        silver.groupBy("municipio")
        .count()
        .withColumn("folded", fold_name(col("municipio")))
    )
    canonical = F.min(struct((-col("count")).alias("rarity"), "municipio"))["municipio"]
    mapping = join_skewed(
        names,
        names.groupBy("folded").agg(canonical.alias("usual")),
        "folded",
        spread="municipio",
    )
    renamed = join_null_safe(silver, mapping, "municipio").withColumn(
        "municipio", col("usual")
    )
    return renamed.groupBy(KEY).agg(
        F.sum("pib").alias("pib"), count("*").alias("spellings")
    )


def merged_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver panel after merging series that were split by accent or whitespace differences."""
    return merge_spellings(load(spark, data_dir, "silver_panel"))


def _generate_deletion_variants(names: DataFrame) -> DataFrame:
    """Explode each name into hashed variants with the character at ``cut`` deleted; ``cut`` 0 is the unchanged name."""
    position, name = col("cut"), col("folded")
    variant = concat(left(name, position - 1), substr(name, position + 1))
    exploded = names.withColumn("cut", explode(sequence(lit(0), F.length(name))))
    return exploded.withColumn("variant", xxhash64("state", variant))


def _generate_candidate_variants(
    official: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Apply `_generate_deletion_variants` to the official names, pruning most variants that no spelling can match.

    A single edit affects one third of a name and leaves the prefix and suffix around that segment unchanged. A segment
    therefore needs variants only if a spelling of compatible length has the same prefix and suffix. A semi-join checks
    this without fan-out, however many names are similar. Halves would prune too little, as many names share a word.
    """
    name = col("folded")
    length = col("length")
    segment = col("third")
    position = col("cut")
    start = (length * segment / 3).cast("int")
    end = (length * (segment + 1) / 3).cast("int")
    block_key = xxhash64("state", length, left(name, start), right(name, length - end))
    segment_indices = explode(lit([0, 1, 2]))
    candidate_lengths = explode(sequence(F.length(name) - 1, F.length(name) + 1))

    probes = spellings.withColumn("length", candidate_lengths).withColumn(
        "third", segment_indices
    )
    segments = official.withColumn("length", F.length(name)).withColumn(
        "third", segment_indices
    )
    candidates = segments.join(
        probes.select(block_key.alias("sought")).hint("merge"),
        block_key == col("sought"),
        "left_semi",
    )
    return _generate_deletion_variants(candidates).where(
        (position == 0) | position.between(start + 1, end)
    )


def _find_one_edit_matches(spellings: DataFrame, official: DataFrame) -> DataFrame:
    """Match spellings that have no exact match to the official names at edit distance 1.

    Two such names become equal when a character is deleted from the longer one, or from both at the same position.
    Joining on these variants finds every match with low fan-out: at most one name per position and letter.
    """
    # Skip oversized values: they cannot match any official name and would explode into too many variants.
    matchable = spellings.where(
        F.length("folded") <= official.agg(F.max(F.length("folded")) + 1).scalar()
    )
    official_variants = _generate_candidate_variants(official, matchable).select(
        "state", "variant", col("folded").alias("official"), "id", "ids"
    )
    # Force a sort-merge join: Spark estimates size from the unexploded names and would broadcast far too much data.
    candidates = _generate_deletion_variants(matchable).join(
        official_variants.hint("merge"), ["variant", "state"]
    )
    matches = candidates.where(levenshtein("folded", "official", 1) == 1).select(
        "state", "folded", "id", "ids"
    )
    return (
        matches.distinct()
        .groupBy("state", "folded")
        .agg(F.min("id").alias("id"), F.sum("ids").alias("ids"))
    )


def resolve_names(bronze: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Match each raw (state, name) pair to the register, ignoring case, accents and whitespace.

    Exact matches take precedence over fuzzy matches at edit distance 1. Ties resolve to the lowest id, and
    ``best_matches`` holds the number of equally good matches.
    """
    join_key = ["state", "folded"]
    raw_names = bronze.select(SPELLING_KEY).dropna().distinct()
    normalized_columns = {
        "state": normalize_entity(col("uf")),
        "folded": fold_name(col("nome_do_municipio")),
    }
    spellings = materialize(raw_names.withColumns(normalized_columns))
    official = materialize(
        municipalities.groupBy(
            col("uf").alias("state"), fold_name(col("nome")).alias("folded")
        ).agg(F.min("municipio_id").alias("id"), count("*").alias("ids"))
    )
    joined = materialize(
        join_skewed(spellings, official, join_key, spread=SPELLING_KEY, how="left")
    )
    is_matched = col("ids").isNotNull()
    exact = joined.where(is_matched).withColumn("edits", lit(0))
    unmatched = joined.where(~is_matched).select(*SPELLING_KEY, *join_key)
    fuzzy = _find_one_edit_matches(
        unmatched.select(join_key).distinct(), official
    ).withColumn("edits", lit(1))
    return exact.unionByName(
        join_skewed(unmatched, fuzzy, join_key, spread=SPELLING_KEY, how="left")
    ).select(
        *SPELLING_KEY,
        col("id").alias("matched_id"),
        "edits",
        coalesce("ids", lit(0)).alias("best_matches")
    )


def name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw spelling to the best-matching official municipality."""
    return resolve_names(
        load(spark, data_dir, "bronze_accounts"),
        load(spark, data_dir, "municipalities"),
    )
