"""Unsupervised entity resolution for manually entered customer records.

Each match rule (the ``clue`` column) generates match keys that tolerate one kind of data entry error: a phone number
or first name with one character deleted, an initial plus surname, or a name's consonants. Records that share a key
are linked to a single hub, which avoids pairwise comparisons.

Rule precision is estimated from the data. Customers tend to use a single branch, so false matches cross branches as
often as random record pairs do, while true matches rarely cross. A rule's cross-branch link rate therefore gives its
precision, which determines whether the rule is applied globally, only within a branch, or not at all.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.spelling import (
    consonants,
    national_number,
    normalize_label,
    plain_name,
)
from tillbook.operators.cuts import KeySample, small_groups
from tillbook.operators.graphs import connected_components, relabel, star_edges
from tillbook.operators.joins import lookup
from tillbook.operators.key_sets import KeySet
from tillbook.schema import PHONE
from tillbook.sources.scratch import materialize, materialize_counted

REQUIRED_PRECISION = 0.95
# Weight of a rule's prior precision, expressed as a pseudo-count of observed links.
PRIOR_LINKS = 3
PHONE_DIGITS = 11
# Minimum number of digits required to match a truncated phone number.
PHONE_PREFIX_DIGITS = 7
# Length bounds for fuzzy first name matching: shorter names often differ by one letter, and longer words aren't names.
MIN_NAME_LETTERS, MAX_NAME_LETTERS = 5, 40


@dataclass(frozen=True)
class MatchRuleReliability:
    """Estimated precision of a match rule's ``links``, overall and within a branch."""

    clue: str
    links: int
    precision: float
    precision_in_branch: float


@dataclass(frozen=True)
class CustomerMatches:
    """``records`` maps each distinct raw phone and name to a person; ``clues`` holds per-rule precision estimates."""

    records: DataFrame
    clues: list[MatchRuleReliability]


def match_customers(
    standardized_df: DataFrame, required_precision: float = REQUIRED_PRECISION
) -> CustomerMatches:
    """Cluster manually entered customer records by person.

    ``person_id`` is the person's lowest entry ID; ``person_phone`` and ``person_name`` are their most common spellings.
    """
    records = materialize(_build_customer_records(standardized_df))
    branch_sizes = (
        records.dropna(subset="home")
        .groupBy("home")
        .agg(F.count("*").cast("double").alias("size"))
    )
    same_branch_probability = (
        branch_sizes.agg(F.sum(F.pow("size", 2)) / F.pow(F.sum("size"), 2)).first()[0]
        or 1.0
    )

    all_reliabilities = []
    # Apply stronger rules first so that weaker rules are evaluated only on the additional links they produce.
    for build_keys, prior in (
        (_same_phone_keys, 1.0),
        (_similar_phone_keys, 1.0),
        (_phone_prefix_keys, 0.5),
        (_name_keys, 0.0),
    ):
        keys = materialize(_filter_shared_keys(build_keys(records)))
        reliabilities = _estimate_reliabilities(keys, prior, same_branch_probability)
        records = materialize(
            _link_records(records, keys, reliabilities, required_precision)
        )
        all_reliabilities += reliabilities

    def get_most_frequent(column: str, is_valid: Column) -> Column:
        return F.max(
            F.struct(
                is_valid.eqNullSafe(True), "entries", -F.col("first_entry"), column
            )
        )[column]

    people = records.groupBy("person").agg(
        F.min("first_entry").alias("person_id"),
        get_most_frequent("phone", F.length("phone") == PHONE_DIGITS).alias(
            "person_phone"
        ),
        get_most_frequent("customer_name", F.col("customer_name").isNotNull()).alias(
            "person_name"
        ),
        F.count("*").alias("person_records"),
    )
    matched = lookup(
        records.select(PHONE, "customer_name", "entries", "person"), people, ["person"]
    )
    return CustomerMatches(matched.drop("person"), all_reliabilities)


def _build_customer_records(standardized_df: DataFrame) -> DataFrame:
    """Return one row per raw phone and name, with normalized values, a ``home`` branch and a unique ``person`` ID."""
    records = materialize(
        standardized_df.dropna(how="all", subset=[PHONE, "customer_name"])
        .groupBy(
            PHONE,
            "customer_name",
            normalize_label(F.col("branch_name")).alias("branch"),
        )
        .agg(F.count("*").alias("entries"), F.min("entry_id").alias("first_entry"))
        .groupBy(PHONE, "customer_name")
        .agg(
            F.sum("entries").alias("entries"),
            F.min("first_entry").alias("first_entry"),
            F.max(F.struct(F.col("branch").isNotNull(), "entries", "branch"))[
                "branch"
            ].alias("home"),
        )
        .withColumns(
            {
                "phone": national_number(F.col(PHONE)),
                "name": plain_name(F.col("customer_name")),
            }
        )
    )
    # Impute a missing name from the phone's primary user, so the record cannot link two people who share a phone.
    primary_user = F.max(F.struct("entries", "name"))["name"].alias("main_user")
    primary_users_by_phone = (
        records.dropna(subset="name").groupBy("phone").agg(primary_user)
    )
    return lookup(records, primary_users_by_phone, ["phone"]).withColumns(
        {
            "words": F.split(F.coalesce("name", "main_user"), " "),
            "person": F.col("first_entry"),
        }
    )


def _name_variants() -> dict[str, Column]:
    """Return arrays of name variants for matching reordered, single-word, abbreviated or misspelled names."""
    first_name = F.get("words", 0)
    initial = F.substring(F.get("words", 0), 1, 1)
    surnames = F.array(
        F.get("words", 1), F.when(F.size("words") > 2, F.element_at("words", -1))
    )
    has_valid_length = F.length(first_name).between(MIN_NAME_LETTERS, MAX_NAME_LETTERS)
    deletion_variants = F.transform(
        F.sequence(F.lit(1), F.length(first_name)),
        lambda pos: F.overlay(first_name, F.lit(""), pos, 1),
    )
    return {
        "whole_name": F.array(F.array_join(F.sort_array("words"), " ")),
        "first_name": F.array(first_name),
        "initial_and_surname": F.transform(
            surnames, lambda surname: F.concat(initial, F.lit(" "), surname)
        ),
        "similar_first_name": F.array_append(
            F.when(has_valid_length, deletion_variants).otherwise(F.array()), first_name
        ),
        "consonants": F.when(
            F.size("words") > 1, F.array(consonants(F.array_join("words", " ")))
        ),
    }


def _with_name_variants(phone_rule: str, phones: Column) -> dict[str, Column]:
    def combine_with_phones(names: Column) -> Column:
        return F.transform(
            phones,
            lambda phone: F.transform(
                names, lambda name: F.concat(phone, F.lit(" "), name)
            ),
        )

    return {
        f"{phone_rule}+{name_rule}": F.flatten(combine_with_phones(names))
        for name_rule, names in _name_variants().items()
    }


def _same_phone_keys(records: DataFrame) -> DataFrame:
    phone = F.array("phone")
    missing_name_rule = {"same_phone+no_name": F.when(F.col("words").isNull(), phone)}
    return _keys(records, _with_name_variants("same_phone", phone) | missing_name_rule)


def _similar_phone_keys(records: DataFrame) -> DataFrame:
    phone, length = F.col("phone"), F.length("phone")
    # Numbers that differ by one substitution, deletion, insertion or transposition share a single-deletion variant.
    deletion_variants = (
        F.overlay(phone, F.lit(""), pos, 1) for pos in range(1, PHONE_DIGITS + 2)
    )
    phone_variants = F.when(
        F.abs(length - PHONE_DIGITS) <= 1, F.array(*deletion_variants)
    )
    return _keys(records, _with_name_variants("similar_phone", phone_variants))


def _phone_prefix_keys(records: DataFrame) -> DataFrame:
    """Build prefix keys that match a truncated phone number to a full number, provided its owner is unambiguous."""
    phone, length = F.col("phone"), F.length("phone")
    prefixes = F.array(
        *(
            F.substring(phone, 1, prefix_length)
            for prefix_length in range(PHONE_PREFIX_DIGITS, PHONE_DIGITS)
        )
    )
    truncated = records.filter(length.between(PHONE_PREFIX_DIGITS, PHONE_DIGITS - 1))
    truncated = _keys(truncated, _with_name_variants("phone_stem", F.array(phone)))
    prefix_groups = _keys(
        records.filter(length >= PHONE_DIGITS),
        _with_name_variants("phone_stem", prefixes),
    ).groupBy("clue", "key")
    owners = prefix_groups.agg(
        F.min("person").alias("person"),
        F.max("person").alias("other"),
        F.min("home").alias("home"),
    )
    return truncated.unionByName(owners.filter("person = other").drop("other"))


def _name_keys(records: DataFrame) -> DataFrame:
    variants = {
        rule: keys
        for rule, keys in _name_variants().items()
        if rule != "similar_first_name"
    }
    is_full_name = (F.size("words") > 1) & (F.length(F.get("words", 0)) > 1)
    return _keys(
        records, variants | {"whole_name": F.when(is_full_name, variants["whole_name"])}
    )


def _keys(records: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    keys_by_rule = records.select(
        "person", "home", *(keys.alias(rule) for rule, keys in rules.items())
    )
    unpivoted = keys_by_rule.unpivot(["person", "home"], None, "clue", "keys")
    return unpivoted.select(
        "person", "home", "clue", F.explode("keys").alias("key")
    ).dropna(subset="key")


def _filter_shared_keys(keys: DataFrame) -> DataFrame:
    """Return distinct rows for keys shared by multiple people. Only these affect links or precision estimates.

    Unshared keys are filtered by hash to avoid shuffling their strings. A hash collision only retains an extra key.
    """
    hashed_keys = keys.withColumn("hash", F.xxhash64("clue", "key"))
    hashes, row_count = materialize_counted(hashed_keys.select("hash", "person"))
    person_bounds = small_groups(hashes, ["hash"], row_count).agg(
        F.min("person").alias("person"), F.max("person").alias("other")
    )
    shared_hashes = KeySet(
        person_bounds.filter("person != other").select("hash"), null_safe=False
    )
    return (
        shared_hashes.inside(hashed_keys, KeySample(hashes, row_count, is_shared=False))
        .drop("hash")
        .distinct()
    )


def _estimate_reliabilities(
    keys: DataFrame, prior: float, same_branch_probability: float
) -> list[MatchRuleReliability]:
    size = F.col("size")
    link_stats = (
        keys.groupBy("clue", "key", "person")
        .agg(F.min("home").alias("home"))
        .dropna(subset="home")
        .groupBy("clue", "key", "home")
        .agg(F.count("*").cast("double").alias("size"))
        .groupBy("clue", "key")
        .agg(
            F.sum(size * (size - 1)).alias("pairs_in_branch"), F.sum(size).alias("size")
        )
        .filter(size > 1)
        .groupBy("clue")
        # Count a key shared by n people as n - 1 links so that a high-frequency key cannot dominate the estimate.
        .agg(
            F.sum(size - 1).alias("links"),
            F.sum(size - 1 - F.col("pairs_in_branch") / size).alias("crossing"),
        )
    )
    reliabilities = []
    for rule, links, cross_branch_links in sorted(link_stats.collect()):
        expected_random_cross_branch_links = links * (1 - same_branch_probability)
        false_discovery_rate = min(
            1.0,
            (cross_branch_links + PRIOR_LINKS * (1 - prior))
            / (expected_random_cross_branch_links + PRIOR_LINKS),
        )
        precision = 1 - false_discovery_rate
        precision_in_branch = precision / (
            precision + false_discovery_rate * same_branch_probability
        )
        reliabilities.append(
            MatchRuleReliability(
                rule, int(links), round(precision, 6), round(precision_in_branch, 6)
            )
        )
    return reliabilities


def _link_records(
    records: DataFrame,
    keys: DataFrame,
    reliabilities: list[MatchRuleReliability],
    required_precision: float,
) -> DataFrame:
    global_rules = [
        rule.clue for rule in reliabilities if rule.precision >= required_precision
    ]
    branch_rules = [
        rule.clue
        for rule in reliabilities
        if rule.precision_in_branch >= required_precision
    ]
    scope = F.when(F.col("clue").isin(global_rules), "").when(
        F.col("clue").isin(branch_rules), F.col("home")
    )
    reliable_keys = keys.withColumn("scope", scope).dropna(subset="scope")
    return relabel(
        records,
        "person",
        connected_components(
            star_edges(reliable_keys, "person", ["clue", "key", "scope"])
        ),
    )
