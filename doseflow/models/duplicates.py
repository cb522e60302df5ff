"""Find probable duplicates among patient ids that share no document.

Ids are blocked on exact sex, race, municipality and postcode, on age within one year, and
optionally on part of their dose history. A missing attribute is not evidence for or against a
match, so additional blocking passes ignore attributes that some ids lack. Each id belongs to many
blocks, but few can produce a match, so blocks are pruned before their members are shuffled.

Block members are compared with a single anchor rather than pairwise. The next anchor is chosen from
the members left unmatched by conflicting doses, until none remain. A block of identical records
therefore costs one comparison per member, regardless of its size.

Evidence is weighted by rarity, as in Fellegi-Sunter record linkage: the more unrelated patients in
a postcode are expected to agree by chance, the lower the match probability.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    bit_count,
    bit_or,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from doseflow.analytics.networks import find_shared_documents
from doseflow.functions.days import dose_day
from doseflow.model import FIRST_DOSE, PATIENTS, SECOND_DOSE
from doseflow.operators.counts import count_by
from doseflow.operators.frames import union_all
from doseflow.operators.joins import lookup_join, bloom_split_by_keys
from doseflow.operators.keyed import keep_first
from doseflow.plans.normalize import candidates, cast_to_schema
from doseflow.storage.scratch import materialize

# Sets of attributes are encoded as bitmasks.
_ATTRIBUTE_BITS = {
    "sexo": 1,
    "raca_cor_fk": 2,
    "idade": 4,
    "municipio_fk": 8,
    "cep": 16,
}
_AREA_MASK = _ATTRIBUTE_BITS["municipio_fk"] | _ATTRIBUTE_BITS["cep"]
_ALL_ATTRIBUTES_MASK = sum(_ATTRIBUTE_BITS.values())

_BLOCKING_KEYS = ["area", "looks", "clue"]
_COHORT_KEYS = ["area", "clue"]
_PAIR_KEYS = ["id", "match"]

# Maps each evidence type to the dose history columns that must match, and a pseudocount of
# unrelated patients in the postcode assumed to share them even if the feed shows none.
_EVIDENCE_RULES = {
    "same_visit": (["facility", "dia"], 0.05),
    "same_facility": (["facility"], 1.0),
    "same_traits": ([], 1.0),
}

# A person receives each numbered dose once, so each conflicting date divides the odds by this.
_CONFLICT_ODDS = 20


def find_probable_duplicates(
    feed: DataFrame, duplicate_rate: float = 0.01, min_probability: float = 0.5
) -> DataFrame:
    """Return probable duplicate pairs (`codigo_paciente`, `same_as`) with their `evidence`.

    `duplicate_rate` is the prior probability that an id has an undetected duplicate. The output
    `probability` is only as reliable as that prior, so use it to rank matches for manual review.
    """
    doses = materialize(_doses(feed), "dose-history")
    profiles = materialize(_build_patient_profiles(feed), "profiles")
    patient_evidence = materialize(_join_dose_evidence(profiles, doses), "clues")
    pass_masks = _get_blocking_passes(profiles)
    odds = (duplicate_rate / col("by_chance")).alias("odds")
    blocks = _blocks(profiles, patient_evidence, pass_masks).filter(
        _odds_to_probability(odds) >= min_probability
    )
    members = _get_block_members(
        patient_evidence, pass_masks, materialize(blocks, "blocks")
    )
    person = struct((-col("records")).alias("rank"), "id", "missing", "courses")
    enriched_members = members.join(_collect_course_dates(doses), "id", "left").select(
        *_BLOCKING_KEYS,
        "ignored",
        odds,
        person.alias("person"),
        lit(True).alias("unmatched"),
    )
    pairs = _score_candidate_pairs(
        materialize(enriched_members, "members"), min_probability
    )
    best_matches = materialize(
        keep_first(pairs, _PAIR_KEYS, desc("probability"), "evidence"), "matches"
    )
    unlinked_pairs = best_matches.join(
        _filter_pairs_sharing_document(best_matches, feed), _PAIR_KEYS, "left_anti"
    )
    return unlinked_pairs.toDF("codigo_paciente", "same_as", "evidence", "probability")


def _odds_to_probability(odds: Column) -> Column:
    return odds / (1 + odds)


def _build_patient_profiles(feed: DataFrame) -> DataFrame:
    """Return each id's first non-empty attribute values and a bitmask of the `missing` ones."""
    first_non_empty = [
        min_by(name, when(col(name).cast("string") != "", col("ord"))).alias(name)
        for name in _ATTRIBUTE_BITS
    ]
    records = cast_to_schema(candidates(feed, PATIENTS), PATIENTS).filter(
        col("id") != ""
    )
    missing_mask = sum(
        isnull(name).cast("int") * bit for name, bit in _ATTRIBUTE_BITS.items()
    )
    profiles = records.groupBy("id").agg(count("*").alias("records"), *first_non_empty)
    return profiles.withColumn("missing", missing_mask)


def _doses(feed: DataFrame) -> DataFrame:
    return (
        feed.filter(col("codigo_paciente") != "")
        .select(
            col("codigo_paciente").alias("id"),
            col("codigo_vacina").alias("vaccine"),
            col("codigo_dose_vacina").alias("dose"),
            col("codigo_cnes_estabelecimento").alias("facility"),
            dose_day("data_vacina").alias("dia"),
        )
        .distinct()
    )


def _get_blocking_passes(profiles: DataFrame) -> list[int]:
    """Return a bitmask of the attributes to ignore in each blocking pass.

    Includes the empty mask, each observed `missing` mask, and pairwise unions of the observed
    single-attribute masks. The mask that ignores every attribute is excluded.
    """
    missing_masks = {
        row.missing for row in profiles.select("missing").distinct().collect()
    }
    pair_masks = {
        left | right
        for left, right in combinations(missing_masks & {*_ATTRIBUTE_BITS.values()}, 2)
    }
    return sorted({0, *missing_masks, *pair_masks} - {_ALL_ATTRIBUTES_MASK})


def _masked_attribute(name: str, ignored_mask: Column) -> Column:
    """Return the attribute, or null if it is in `ignored_mask`. Nulls in structs join as equal."""
    return when(ignored_mask.bitwiseAND(_ATTRIBUTE_BITS[name]) == 0, col(name)).alias(
        name
    )


def _area_key(ignored_mask: Column) -> Column:
    return struct(
        _masked_attribute("municipio_fk", ignored_mask),
        _masked_attribute("cep", ignored_mask),
    )


def _with_demographic_keys(profiles: DataFrame, pass_masks: list[int]) -> DataFrame:
    """Explode each row by blocking pass and demographic key (`looks`).

    A row is included only in passes that ignore all of its missing attributes.
    """
    ignored_mask = col("ignored")
    exploded = profiles.withColumn("ignored", explode(lit(pass_masks)))
    # Assign each age to two overlapping buckets so that ages one year apart share a key.
    age = _masked_attribute("idade", ignored_mask).cast("long")
    exploded = exploded.filter("missing | ignored = ignored").withColumn(
        "cohort", explode_outer(when(age.isNotNull(), array(age, age + 1)))
    )
    demographic_key = struct(
        _masked_attribute("sexo", ignored_mask),
        _masked_attribute("raca_cor_fk", ignored_mask),
        "cohort",
    )
    return exploded.withColumn("looks", demographic_key)


def _join_dose_evidence(profiles: DataFrame, doses: DataFrame) -> DataFrame:
    """Join each profile to the distinct evidence keys (`clue`) from its dose history."""
    evidence = union_all(
        doses.dropna(subset=["id", *history_cols]).select(
            "id",
            lit(name).alias("evidence"),
            lit(pseudocount).alias("unseen"),
            *history_cols,
        )
        for name, (history_cols, pseudocount) in _EVIDENCE_RULES.items()
    )
    evidence_keys = evidence.select(
        "id", struct(*evidence.columns[1:]).alias("clue")
    ).distinct()
    return lookup_join(
        evidence_keys, profiles, "id", spread_by="clue", how="inner", probe=doses
    )


def _assign_blocks(patient_evidence: DataFrame, pass_masks: list[int]) -> DataFrame:
    """Return one row per id and block. The unfiltered result is too large to shuffle or store."""
    assignments = _with_demographic_keys(patient_evidence, pass_masks).withColumn(
        "area", _area_key(col("ignored"))
    )
    return assignments.select("id", "records", "missing", "ignored", *_BLOCKING_KEYS)


def _blocks(
    profiles: DataFrame, patient_evidence: DataFrame, pass_masks: list[int]
) -> DataFrame:
    """Return the candidate blocks that may contain a match.

    A pass keeps a block only if each ignored attribute is missing from at least one member.
    Complete profiles do not affect that check. `by_chance` is the expected number of unrelated
    patients in the area with the same demographic and evidence keys.
    """
    is_complete = col("missing") == 0
    assignments = _assign_blocks(
        patient_evidence.filter(is_complete), [0]
    ), _assign_blocks(patient_evidence.filter(~is_complete), pass_masks)
    block_stats = (
        union_all(assignments)
        .groupBy("ignored", *_BLOCKING_KEYS)
        .agg(count("*").alias("ids"), bit_or("missing").alias("lacking"))
    )
    candidate_blocks = block_stats.filter(
        "lacking = ignored AND (ids > 1 OR ignored > 0)"
    )
    candidate_blocks = materialize(
        candidate_blocks.drop("ids", "lacking"), "needed-blocks"
    )

    frequencies = _compute_demographic_frequencies(profiles, pass_masks)
    cohort_sizes = _compute_cohort_sizes(patient_evidence, pass_masks, candidate_blocks)
    blocks = lookup_join(
        candidate_blocks,
        frequencies,
        ["ignored", "looks"],
        spread_by="clue",
        how="inner",
    )
    blocks = lookup_join(
        blocks,
        cohort_sizes,
        _COHORT_KEYS,
        spread_by="looks",
        how="inner",
        probe=candidate_blocks,
    )
    unrelated_count = col("crowd") - 2 + col("clue.unseen")
    return blocks.select(
        *_BLOCKING_KEYS, (unrelated_count * col("common")).alias("by_chance")
    )


def _compute_demographic_frequencies(
    profiles: DataFrame, pass_masks: list[int]
) -> DataFrame:
    """Compute the relative frequency (`common`) of each demographic key in each pass."""
    demographic_counts = count_by(
        profiles, "sexo", "raca_cor_fk", "idade", "missing", name="ids"
    )
    frequency = F.sum("ids") / profiles.agg(count("*")).scalar()
    frequencies = (
        _with_demographic_keys(demographic_counts, pass_masks)
        .groupBy("ignored", "looks")
        .agg(frequency.alias("common"))
    )
    return materialize(frequencies, "shares")


def _compute_cohort_sizes(
    patient_evidence: DataFrame, pass_masks: list[int], blocks: DataFrame
) -> DataFrame:
    """Count the ids (`crowd`) that share a block's area and evidence key.

    Counts span all demographic keys. Cohorts with a single id are dropped.
    """
    area_masks = sorted({mask & _AREA_MASK for mask in pass_masks})
    area_keys = array_distinct(array(*[_area_key(lit(mask)) for mask in area_masks]))
    prefiltered, _ = bloom_split_by_keys(
        patient_evidence.select(explode(area_keys).alias("area"), "clue"),
        blocks,
        _COHORT_KEYS,
    )
    return materialize(
        count_by(prefiltered, *_COHORT_KEYS, name="crowd").filter("crowd > 1"), "crowds"
    )


def _get_block_members(
    patient_evidence: DataFrame, pass_masks: list[int], blocks: DataFrame
) -> DataFrame:
    """Return the ids in each block. Two Bloom filters limit the false positives that are shuffled."""
    cohort_candidates, _ = bloom_split_by_keys(
        _assign_blocks(patient_evidence, pass_masks), blocks, _COHORT_KEYS
    )
    candidate_members = materialize(
        bloom_split_by_keys(cohort_candidates, blocks, _BLOCKING_KEYS)[0],
        "possible-members",
    )
    return lookup_join(
        candidate_members, blocks, _BLOCKING_KEYS, spread_by="id", how="inner"
    )


def _collect_course_dates(doses: DataFrame) -> DataFrame:
    """Collect each id's earliest first- and second-dose dates (at most two entries per vaccine)."""
    numbered_doses = doses.filter(col("dose").isin(FIRST_DOSE, SECOND_DOSE))
    dose_dates = numbered_doses.select(
        "id", concat("dose", "vaccine").alias("course"), "dia"
    ).dropna()
    earliest_dates = dose_dates.groupBy("id", "course").agg(F.min("dia").alias("dia"))
    return earliest_dates.groupBy("id").agg(
        collect_list(struct("course", "dia")).alias("courses")
    )


def _score_candidate_pairs(members: DataFrame, min_probability: float) -> DataFrame:
    """Return the accepted pairs in each block with their `evidence` and `probability`.

    In each (`id`, `match`) pair, `match` is the id with more records.
    """
    member_courses = col("person.courses")
    anchor_courses = col("anchor.courses")
    shared_dose_count = array_size(
        array_intersect(member_courses["course"], anchor_courses["course"])
    )
    conflict_count = zeroifnull(
        shared_dose_count - array_size(array_intersect(member_courses, anchor_courses))
    )
    probability = _odds_to_probability(
        col("odds") / F.pow(lit(_CONFLICT_ODDS), conflict_count)
    )
    # If both ids have a value for an ignored attribute, leave them to the pass that compares it.
    belongs_to_pass = expr("person.missing | anchor.missing = ignored")
    is_match = belongs_to_pass & (probability >= min_probability)
    is_anchor_candidate = expr("unmatched AND (ignored = 0 OR person.missing > 0)")
    anchor_order = desc(bit_count("person.missing")), "person.rank", "person.id"

    matches_by_round = []
    while not matches_by_round or not members.filter(is_anchor_candidate).isEmpty():
        anchors = keep_first(
            members.filter(is_anchor_candidate), _BLOCKING_KEYS, *anchor_order
        )
        anchors = anchors.select(*_BLOCKING_KEYS, col("person").alias("anchor"))
        pairs = lookup_join(
            members, anchors, _BLOCKING_KEYS, spread_by="person.id", how="inner"
        )
        comparisons = materialize(pairs.filter("person.id != anchor.id"), "comparisons")
        matches_by_round.append(comparisons.filter(is_match))
        members = comparisons.withColumn(
            "unmatched", col("unmatched") & ~is_match
        ).drop("anchor")
    return union_all(matches_by_round).select(
        greatest("person", "anchor")["id"].alias("id"),
        least("person", "anchor")["id"].alias("match"),
        "clue.evidence",
        probability.alias("probability"),
    )


def _filter_pairs_sharing_document(pairs: DataFrame, feed: DataFrame) -> DataFrame:
    documents = find_shared_documents(feed).select(
        "codigo_paciente", "codigo_documento"
    )
    documents = materialize(documents.toDF("id", "document"), "documents")
    pairs_with_documents = lookup_join(
        documents, pairs, "id", spread_by="document", how="inner"
    )
    match_documents = documents.withColumnRenamed("id", "match")
    return lookup_join(
        pairs_with_documents,
        match_documents,
        ["match", "document"],
        spread_by="id",
        how="left_semi",
    )
