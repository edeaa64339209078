"""Infer the wallet and position of slips whose id or wallet number is missing or mistyped.

A slip's balance and amount give its wallet's opening and closing balances, so consecutive slips in a wallet form a
balance chain. An *unmatched* slip has no position in a chain or is inconsistent with its current one, and a *gap* is a
pair of neighbours whose balances are not known to match. *Lost* slips (missing an id or wallet) that link to each other
form a *run*, which is matched to a gap as a single slip.

The candidate gaps for an unmatched slip share both its balances, one of them, its amount or its wallet. Gaps with the
same join key can only be distinguished by time and id, so an as-of join selects the latest gap per key that starts
before the slip's time or id. This takes one sorted pass, regardless of how many gaps share a balance.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.cleaning import local_time
from tillbook.functions.dates import file_date
from tillbook.functions.money import closing_balance_by_threshold, signed_amount
from tillbook.functions.spelling import national_number, normalize_label
from tillbook.operators.graphs import rank_paths
from tillbook.operators.joins import lookup
from tillbook.operators.sequences import Sequences
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schema import BALANCE, MONEY_TOTAL, WALLET
from tillbook.sources.scratch import materialize, materialize_counted

BALANCE_SIGNALS = ("opening", "closing", "amount")
# Placing a lost slip requires two matching signals. Overriding a value the clerk entered requires three.
CLUES_TO_PLACE, CLUES_TO_MOVE = 2, 3
# Sentinel position for an unmatched slip with no time or id, so it sorts after every gap.
END = 2**63 - 1


def place_unmatched_slips(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row per unmatched slip, with its proposed wallet and neighbours and the supporting ``evidence``.

    ``problem`` is ``id_lost``, ``wallet_lost``, ``id_mistyped`` or ``wallet_mistyped``. A lost slip with no matching
    gap is returned without a placement. Duplicate entries of a slip are reported under the first one. ``placed_id``
    sorts the slip between its neighbours; it may differ from the id on the paper slip.
    """
    slips, slip_count = materialize_counted(_distinct_slips(raw, policy))
    slip = F.col("slip")
    lost_slips = slips.filter(_is_lost())
    chained = materialize(_with_neighbours(slips.filter(~_is_lost()), slip_count))

    is_isolated = F.col("left").isNull() & F.col("right").isNull()
    mismatched = chained.filter(
        (_count_balance_signals(True) == 0)
        & ((_count_balance_signals(False) > 0) | is_isolated)
    )
    gaps = _find_gaps(chained)
    runs = _find_runs(lost_slips, gaps)
    unmatched = lost_slips.union(mismatched.select("slip")).union(
        runs.filter("place = 0").select("run")
    )
    matches = _filter_supported_candidates(_with_nearest_gaps(unmatched, gaps))
    # A wallet number that only lacks its leading zero or has a country code is already in the correct chain.
    normalized = chained.filter(slip["wallet"] != slip[WALLET]).withColumn(
        "evidence", _evidence()
    )

    single_slips = (
        matches.filter(slip["slips"] == 1)
        .unionByName(normalized)
        .unionByName(lost_slips, allowMissingColumns=True)
    )
    single_slips = single_slips.withColumns(
        {"slips": F.lit(1), "placed_wallet": _gap_wallet(), "placed_id": _id_in_gap()}
    )
    placements = single_slips.unionByName(_place_run_members(matches, runs))
    best_placement = F.max(
        F.struct(
            F.array_size("evidence"),
            "slips",
            "left",
            "right",
            "evidence",
            "placed_wallet",
            "placed_id",
        )
    )
    problem = (
        F.when(slip["transaction_id"].isNull(), "id_lost")
        .when(slip["wallet"].isNull(), "wallet_lost")
        .when(F.col("placed_wallet").eqNullSafe(slip[WALLET]), "id_mistyped")
        .otherwise("wallet_mistyped")
    )
    return (
        placements.groupBy("slip")
        .agg(best_placement.alias("place"))
        .select("slip", "place.*")
        .select(
            "slip.entry_id",
            "slip.transaction_id",
            f"slip.{WALLET}",
            problem.alias("problem"),
            "placed_wallet",
            "placed_id",
            F.col("left.entry_id").alias("after_entry_id"),
            F.col("left.transaction_id").alias("after_id"),
            F.col("right.entry_id").alias("before_entry_id"),
            F.col("right.transaction_id").alias("before_id"),
            F.concat_ws(",", "evidence").alias("evidence"),
        )
    )


def apply_placements(raw: DataFrame, placements: DataFrame) -> DataFrame:
    """Apply the wallets and ids from :func:`place_unmatched_slips` to the raw entries, ready for another repair."""
    joined = raw.join(
        placements.select("entry_id", "placed_wallet", "placed_id"), "entry_id", "left"
    )
    updates = {
        WALLET: F.coalesce("placed_wallet", WALLET),
        "transaction_id": F.coalesce("placed_id", "transaction_id"),
    }
    return joined.withColumns(updates).select(raw.columns)


def _distinct_slips(raw: DataFrame, policy: Policy) -> DataFrame:
    transaction_type = normalize_label(F.col("transaction_type"))
    balance = F.abs(BALANCE)
    delta = signed_amount(transaction_type, F.abs("amount"))
    money_columns = {
        "move": delta,
        "opening": balance - delta,
        "closing": closing_balance_by_threshold(transaction_type, balance, policy),
    }
    normalized = raw.select(
        "entry_id",
        "transaction_id",
        WALLET,
        national_number(F.col(WALLET)).alias("wallet"),
        normalize_label(F.col("branch_name")).alias("branch"),
        local_time(F.col("timestamp_text")).alias("time"),
        file_date(F.col("source_file")).alias("filed_on"),
        *(value.cast(MONEY_TOTAL).alias(name) for name, value in money_columns.items()),
        F.lit(1).cast("bigint").alias("slips"),
    )
    # Entries with neither an id nor a time cannot be identified as duplicates, so keep them separate.
    fallback_key = F.when(
        F.col("transaction_id").isNull() & F.col("time").isNull(), F.col("entry_id")
    )
    grouped = normalized.groupBy(
        "transaction_id", "wallet", "time", "closing", fallback_key
    )
    return grouped.agg(F.min(F.struct(*normalized.columns)).alias("slip")).select(
        "slip"
    )


def _with_neighbours(slips: DataFrame, slip_count: int) -> DataFrame:
    """Return each ``slip`` with the previous (``left``) and next (``right``) slip in its wallet."""
    order_by = ["is_end", "transaction_id", "time", "entry_id"]
    keyed_slips = slips.select(
        "slip.wallet",
        F.lit(False).alias("is_end"),
        *(f"slip.{name}" for name in order_by[1:]),
        "slip",
    )
    # An empty sentinel row at the end of each wallet serves as the right neighbour of its last slip.
    sentinels = keyed_slips.select("wallet", F.lit(True).alias("is_end")).distinct()
    rows = keyed_slips.unionByName(
        sentinels, allowMissingColumns=True
    ).withColumnRenamed("slip", "right")
    triples = (
        Sequences.of(rows, ["wallet"], order_by, slip_count)
        .with_previous(F.col("right"), "slip", "left")
        .rows
    )
    return triples.filter(F.col("slip").isNotNull()).select("slip", "left", "right")


def _find_gaps(chained: DataFrame) -> DataFrame:
    adjacent_pairs = chained.select(F.col("slip").alias("left"), "right")
    leading_gaps = chained.filter(F.col("left").isNull()).select("left", "slip")
    return adjacent_pairs.union(leading_gaps).filter(
        ~(F.col("left.closing") == F.col("right.opening")).eqNullSafe(True)
    )


def _find_runs(lost_slips: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return each linked lost ``slip`` with its ``run``, its index in it (``place``), its predecessor and successor."""
    links = _links(lost_slips, gaps)
    earlier = F.col("earlier")
    later = F.col("later")
    null_slip = F.lit(None)
    endpoints = links.select(later.alias("slip"), earlier, null_slip.alias("later"))
    endpoints = endpoints.union(links.select(earlier, null_slip, later))
    members = endpoints.groupBy("slip").agg(
        F.max(earlier).alias("earlier"), F.max(later).alias("later")
    )
    members = members.withColumn("node", F.col("slip.entry_id"))
    members = materialize(
        members.join(
            rank_paths(members.withColumn("previous", earlier["entry_id"])), "node"
        )
    )

    head_id = F.col("slip.transaction_id") - F.col("place")
    run = F.struct(
        F.col("head").alias("entry_id"),
        F.min(head_id).alias("transaction_id"),
        *(
            F.min(f"slip.{name}").alias(name)
            for name in (WALLET, "wallet", "branch", "time", "filed_on")
        ),
        F.sum("slip.move").cast(MONEY_TOTAL).alias("move"),
        F.min_by("slip.opening", "place").alias("opening"),
        F.max_by("slip.closing", "place").alias("closing"),
        F.count("*").alias("slips"),
    )
    cumulative = Sequences.of(members, ["head"], ["place"]).with_running_max(
        "id_of_head", head_id
    )
    cumulative = cumulative.with_running_max("latest_time", F.col("slip.time")).rows
    return materialize(
        lookup(cumulative, members.groupBy("head").agg(run.alias("run")), ["head"])
    )


def _links(lost_slips: DataFrame, gaps: DataFrame) -> DataFrame:
    """Pair lost slips where ``later`` is the next at its branch to open with the closing balance of ``earlier``.

    Slips on gap boundaries are included in the matching so that a run ends where the wallet's own chain resumes. A slip
    without a time is matched on its file date first, then against all slips that are still unpaired.
    """
    slip, is_opening = F.col("later"), F.col("opens")
    closings = lost_slips.union(gaps.select("left")).select(
        "slip", F.lit(False), "slip.closing"
    )
    openings = lost_slips.union(gaps.select("right")).select(
        "slip", F.lit(True), "slip.opening"
    )
    events = (
        closings.union(openings)
        .toDF("later", "opens", "balance")
        .dropna()
        .select("*", "later.branch")
    )
    events = events.withColumn("entry_id", slip["entry_id"])

    def pair_adjacent(df: DataFrame, fallback_time: Column) -> DataFrame:
        timestamped = df.withColumn(
            "time",
            F.coalesce(
                _epoch_seconds(slip["time"]), fallback_time, F.when(is_opening, END)
            ),
        )
        ordered = Sequences.of_computed(
            timestamped, ["branch", "balance"], ["time", "opens", "entry_id"]
        )
        pairs = ordered.with_previous(F.when(~is_opening, slip), "earlier").rows
        is_wallet_compatible = ~(F.col("earlier.wallet") != slip["wallet"]).eqNullSafe(
            True
        )
        return materialize(
            pairs.filter(is_opening & is_wallet_compatible)
            .select("earlier", "later")
            .dropna()
        )

    initial_pairs = pair_adjacent(
        events,
        _epoch_seconds(
            F.date_add(slip["filed_on"], is_opening.cast("int")).cast("timestamp_ntz")
        ),
    )
    paired_keys = initial_pairs.select("earlier.entry_id", F.lit(False)).union(
        initial_pairs.select("later.entry_id", F.lit(True))
    )
    fallback_pairs = pair_adjacent(
        events.join(
            paired_keys.toDF("entry_id", "opens"), ["entry_id", "opens"], "left_anti"
        ),
        F.lit(None),
    )
    return (
        initial_pairs.union(fallback_pairs)
        .filter(_is_lost("earlier") & _is_lost("later"))
        .filter("earlier != later")
    )


def _place_run_members(matches: DataFrame, runs: DataFrame) -> DataFrame:
    """Return a placement for each member of a run matched to a gap. Ids continue from any known member id."""
    members = lookup(runs, matches.withColumnRenamed("slip", "run"), ["run"], "inner")
    head_id = F.coalesce(
        "id_of_head",
        "run.transaction_id",
        _first_free_id(F.col("latest_time"), F.col("run.slips")),
    )
    return members.select(
        "slip",
        F.coalesce("earlier", "left").alias("left"),
        F.coalesce("later", "right").alias("right"),
        "evidence",
        "run.slips",
        _gap_wallet().alias("placed_wallet"),
        (head_id + F.col("place")).alias("placed_id"),
    )


def _with_nearest_gaps(unmatched: DataFrame, gaps: DataFrame) -> DataFrame:
    left = F.col("left")
    right = F.col("right")
    slip = F.col("slip")
    span = F.struct(
        _gap_wallet().alias("wallet"),
        F.coalesce("right.branch", "left.branch").alias("branch"),
        left["closing"].alias("opening"),
        right["opening"].alias("closing"),
        (right["opening"] - left["closing"]).alias("move"),
        *(left[name].alias(name) for name in ("time", "transaction_id")),
    )
    keyed_gaps = gaps.select(left, right, _candidate_join_keys(span))
    keyed_gaps = keyed_gaps.select(
        "key", "position", F.struct("position", left, right).alias("gap")
    )
    keyed_slips = unmatched.select(_candidate_join_keys(slip), slip).withColumn(
        "position", F.coalesce("position", F.lit(END))
    )
    combined = keyed_gaps.unionByName(keyed_slips, allowMissingColumns=True).withColumn(
        "is_stray", slip.isNotNull()
    )
    nearest = Sequences.of_computed(
        combined, ["key"], ["position", "is_stray"]
    ).with_running_max("nearest", F.col("gap"))
    return nearest.rows.filter("is_stray").select(
        "slip", "nearest.left", "nearest.right"
    )


def _candidate_join_keys(span: Column) -> Column:
    """Explode a slip or gap into one row per join ``key``, with its time or id as the ``position``."""

    def build_key(position: Column, axis: str, *fields: str) -> Column:
        parts = (
            part
            for field in fields
            for part in (F.lit(f" {field} "), span[field].cast("string"))
        )
        key = F.concat(F.lit(axis), *parts)
        return F.when(
            key.isNotNull(), F.struct(key.alias("key"), position.alias("position"))
        )

    balance_pair_keys = [
        ("opening", "closing", "wallet"),
        ("opening", "closing", "branch"),
    ]
    single_signal_keys = [
        ("wallet",),
        *((field, "branch") for field in ("opening", "closing", "move")),
    ]
    time_keys = (
        build_key(_epoch_seconds(span["time"]), "time", *fields)
        for fields in balance_pair_keys + single_signal_keys
    )
    id_keys = (
        build_key(span["transaction_id"], "id", *fields) for fields in balance_pair_keys
    )
    return F.inline(F.array_compact(F.array(*time_keys, *id_keys)))


def _epoch_seconds(time: Column) -> Column:
    return F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), time)


def _filter_supported_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidate placements that have no balance mismatch and enough ``evidence``."""
    slip = F.col("slip")
    signal_count = F.size("evidence")
    is_self_match = slip.eqNullSafe(F.col("left")) | slip.eqNullSafe(F.col("right"))
    can_move = (signal_count >= CLUES_TO_MOVE) & (_count_balance_signals(True) > 0)
    placements = materialize(
        candidates.filter((_count_balance_signals(False) == 0) & ~is_self_match)
        .withColumn("evidence", _evidence())
        .filter(F.when(_is_lost(), signal_count >= CLUES_TO_PLACE).otherwise(can_move))
    )
    # A misplaced slip makes the slip it skipped look misplaced too. Moving the one with more evidence fixes both.
    max_signal_counts = placements.groupBy(slip["entry_id"].alias("neighbour")).agg(
        F.max(signal_count).alias("its_clues")
    )
    neighbours = placements.withColumn(
        "neighbour", F.explode(F.array("left.entry_id", "right.entry_id"))
    )
    outranked = lookup(neighbours, max_signal_counts, ["neighbour"], "inner").filter(
        ~_is_lost() & (F.col("its_clues") > signal_count)
    )
    # A correctly placed slip between two lost slips falsely appears to mismatch both of its neighbours.
    confirmed = neighbours.filter(
        _is_lost() & (_count_balance_signals(True) > 1)
    ).select("neighbour")
    is_confirmed = ~_is_lost() & (slip["entry_id"] == F.col("neighbour"))
    return placements.join(outranked, "slip", "left_anti").join(
        confirmed, is_confirmed, "left_anti"
    )


def _is_lost(slip_col: str = "slip") -> Column:
    return F.col(slip_col).isNotNull() & (
        F.col(slip_col)["transaction_id"].isNull() | F.col(slip_col)["wallet"].isNull()
    )


def _id_in_gap() -> Column:
    return F.when(_match_signals()["id"], F.col("slip.transaction_id")).otherwise(
        _first_free_id(F.col("slip.time"), F.lit(1))
    )


def _first_free_id(time: Column, slip_count: Column) -> Column:
    """Return the first of ``slip_count`` consecutive ids at one end of the gap."""
    left_id = F.col("left.transaction_id")
    right_id = F.col("right.transaction_id")
    # Ids also order the rows of a shift, so use the right end if the left neighbour is from an earlier day.
    align_right = F.to_date("left.time") < F.to_date(time)
    return F.coalesce(
        F.when(align_right, right_id - slip_count), left_id + 1, right_id - slip_count
    )


def _gap_wallet() -> Column:
    return F.coalesce("left.wallet", "right.wallet")


@cache
def _match_signals() -> dict[str, Column]:
    """Return whether each signal supports placing ``slip`` between ``left`` and ``right``; null if inconclusive."""
    left = F.col("left")
    right = F.col("right")
    slip = F.col("slip")

    def is_between(field: str) -> Column:
        return F.least(left[field] <= slip[field], slip[field] <= right[field])

    return {
        "opening": left["closing"] == slip["opening"],
        # A zero closing balance would match the start of any new wallet, so it does not count as evidence.
        "closing": F.when(
            left.isNotNull() | (slip["closing"] != 0),
            slip["closing"] == right["opening"],
        ),
        "amount": F.when(
            slip["closing"].isNull(), left["closing"] + slip["move"] == right["opening"]
        ),
        "wallet": slip["wallet"] == _gap_wallet(),
        "id": is_between("transaction_id"),
        "time": is_between("time"),
    }


def _evidence() -> Column:
    return F.array_compact(
        F.array(*(F.when(signal, name) for name, signal in _match_signals().items()))
    )


def _count_balance_signals(expected: bool) -> Column:
    signals = _match_signals()
    return sum(
        signals[name].eqNullSafe(expected).cast("int") for name in BALANCE_SIGNALS
    )
