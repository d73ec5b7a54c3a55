"""Team metrics over the course of a game: total level, positions and lead over the opponent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnull,
    row_number,
    sort_array,
    struct,
    when,
)

from lanewatch.functions.geometry import world_x, world_y
from lanewatch.functions.times import MINUTE, floor_time
from lanewatch.operators.snapshots import find_game_cuts, hero_snapshots
from lanewatch.plans import ordered
from lanewatch.plans.reuse import prepare_for_reuse
from lanewatch.plans.sizes import repartition_for_tasks
from lanewatch.plans.slices import SLICE, NO_CUTS, Cuts, find_cuts
from lanewatch.properties import (
    ALIVE,
    EVENT_ORDER,
    INITIAL_LEVEL,
    POSITION_COLUMNS,
    TEAM_KEYS,
    TEAM_SIZE,
    TEAMS,
)

LEVEL_COLUMNS = ("team_number", "level")
MEMBER_POSITION_COLUMNS = ("team_number", *POSITION_COLUMNS)

# Maps each lead to a snapshot column and a SQL template for one hero's contribution.
_LEADS = {
    "level_lead": ("level", "{}"),
    "xp_lead": ("xp", "{}"),
    "alive_lead": ("life_state", f"int({{}} = {ALIVE})"),
    "health_lead": ("health", "{}"),
}


def compute_team_levels(messages: DataFrame) -> DataFrame:
    """Return a team's ``total_level`` and ``members`` whenever a member appears or changes level.

    Members are never removed: a hero that switches teams stays in its old team at its last level.
    """
    changes = filter_level_changes(
        hero_snapshots(messages, LEVEL_COLUMNS, previous=LEVEL_COLUMNS)
    )
    return compute_level_totals(changes, find_game_cuts(messages))


def filter_level_changes(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots where any of the :data:`LEVEL_COLUMNS` differs from its previous value."""
    unchanged = expr(
        "level <=> previous_level AND team_number <=> previous_team_number"
    )
    return snapshots.filter(~unchanged).select(
        *TEAM_KEYS, "name", *EVENT_ORDER, "level"
    )


def compute_level_totals(changes: DataFrame, cuts: Cuts) -> DataFrame:
    """Compute the totals for :func:`compute_team_levels` from :func:`filter_level_changes` rows."""
    deltas = ordered.scan(
        changes,
        [*TEAM_KEYS, "name"],
        EVENT_ORDER,
        cuts,
        remembered=ordered.previous("level"),
    ).selectExpr(
        *TEAM_KEYS,
        *EVENT_ORDER,
        "bigint(level) - coalesce(remembered, 0) AS rise",
        "bigint(remembered IS NULL) AS joined",
        f"level != coalesce(remembered, {INITIAL_LEVEL}) AS is_news",
    )
    running = {"total_level": ordered.total("rise"), "members": ordered.total("joined")}
    totals = ordered.scan(deltas, TEAM_KEYS, EVENT_ORDER, cuts, **running)
    return totals.filter("is_news").select(
        "seq", *TEAM_KEYS, "total_level", "members", "event_time"
    )


def to_member_positions(snapshots: DataFrame) -> DataFrame:
    """Convert positions in :data:`MEMBER_POSITION_COLUMNS` snapshots to world ``x`` and ``y``."""
    return snapshots.withColumns(
        {"x": world_x().cast("double"), "y": world_y().cast("double")}
    ).drop(*POSITION_COLUMNS)


def get_first_members(
    observations: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count: int,
    *aggregates: Column,
) -> DataFrame:
    """Return each team's first ``count`` names, ranked (``place``) by first event (``since``)."""
    return (
        observations.groupBy(*keys, "name")
        .agg(F.min(struct(*order)).alias("since"), *aggregates)
        .withColumn(
            "place", row_number().over(Window.partitionBy(*keys).orderBy("since"))
        )
        .filter(col("place") <= count)
    )


def compute_full_team_positions(
    observations: DataFrame,
    keys: Sequence[str] = TEAM_KEYS,
    order: Sequence[str] = EVENT_ORDER,
    size: int = TEAM_SIZE,
    cuts: Cuts | None = None,
) -> DataFrame:
    """Return a team's latest ``positions``, ordered by member name, after each observation.

    ``observations`` is the output of :func:`to_member_positions`. Rows are emitted only while
    exactly ``size`` names are known; an extra name permanently stops the team's output. The roster
    is computed first, so each member has a fixed slot to forward-fill. If hot teams are sliced,
    the output also includes ``SLICE`` and can be grouped within a slice without a shuffle.
    """
    cuts = find_cuts(observations, keys, order) if cuts is None else cuts
    observations = observations.select(*keys, "name", *order, "x", "y")
    observations = prepare_for_reuse(
        observations, *keys, balanced=not cuts, tasks=cuts.tasks
    )
    member_rank = col("place")
    rosters = (
        get_first_members(
            cuts.in_place().spread(observations, keys), keys, order, size + 1
        )
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(when(member_rank <= size, col("name")))).alias(
                "members"
            ),
            F.max(when(member_rank > size, col("since"))).alias("overfull_since"),
        )
        .filter(F.size("members") == size)
    )
    partition_keys = [*keys, SLICE] if cuts else keys
    with_slots = (
        _join_rosters(observations, rosters, keys, cuts)
        .filter(isnull("overfull_since") | (struct(*order) < col("overfull_since")))
        .selectExpr(
            *partition_keys, *order, "array_position(members, name) AS slot", "x", "y"
        )
    )
    coordinates = {
        f"{axis}{slot}": ordered.latest(expr(f"if(slot = {slot}, {axis}, NULL)"))
        for slot in range(1, size + 1)
        for axis in "xy"
    }
    filled = ordered.scan(with_slots, keys, order, cuts, **coordinates)
    return pack_positions(
        filled.dropna(subset=list(coordinates)).drop("slot", "x", "y"), size
    )


def _join_rosters(
    observations: DataFrame, rosters: DataFrame, keys: Sequence[str], cuts: Cuts
) -> DataFrame:
    """Join on team and slice, replicating a hot team's roster to each of its slices."""
    if cuts:
        observations = cuts.with_slice(observations)
        rosters = observations.select(*keys, SLICE).distinct().join(rosters, list(keys))
        observations, rosters = (
            repartition_for_tasks(df, cuts.tasks, *keys, SLICE)
            for df in (observations, rosters)
        )
    # Without the hint, Spark estimates the observations' size from the compressed feed and
    # broadcasts them.
    return observations.join(
        rosters.hint("shuffle_hash"), [*keys, SLICE] if cuts else list(keys)
    )


def compute_team_positions(messages: DataFrame) -> DataFrame:
    """Apply :func:`compute_full_team_positions` to every team of every game."""
    observations = to_member_positions(
        hero_snapshots(messages, MEMBER_POSITION_COLUMNS)
    )
    return compute_full_team_positions(observations, cuts=find_game_cuts(messages))


def coordinate_columns(size: int = TEAM_SIZE) -> list[str]:
    """Return the column names ``x1, y1, x2, y2, ...``."""
    return [f"{axis}{slot}" for slot in range(1, size + 1) for axis in "xy"]


def pack_positions(df: DataFrame, size: int = TEAM_SIZE) -> DataFrame:
    """Combine the :func:`coordinate_columns` into a ``positions`` array of points."""
    points = ", ".join(
        f"struct(x{slot} AS x, y{slot} AS y)" for slot in range(1, size + 1)
    )
    return df.selectExpr("*", f"array({points}) AS positions").drop(
        *coordinate_columns(size)
    )


def unpack_positions(df: DataFrame, size: int = TEAM_SIZE) -> DataFrame:
    """Flatten the ``positions`` array of points into the :func:`coordinate_columns`."""
    coordinates = (
        f"positions[{i}].{axis} AS {axis}{i + 1}" for i in range(size) for axis in "xy"
    )
    return df.selectExpr("*", *coordinates).drop("positions")


def build_lead_timeline(messages: DataFrame, leads: Sequence[str]) -> DataFrame:
    """Return the first team's ``leads`` over the second at the end of each minute with a snapshot.

    Supported leads are ``level_lead, xp_lead, alive_lead, health_lead``. Each snapshot contributes
    only its delta, so a game's running totals are computed over minutes rather than snapshots.
    """

    def build_contribution_sql(lead: str, prefix: str) -> str:
        column, template = _LEADS[lead]
        value = f"bigint({template.format(prefix + column)})"
        when_clauses = f"WHEN {TEAMS[0]} THEN {value} WHEN {TEAMS[1]} THEN -{value}"
        return f"CASE {prefix}team_number {when_clauses} ELSE 0 END"

    columns = ["team_number", *(_LEADS[lead][0] for lead in leads)]
    minute_deltas = (
        hero_snapshots(messages, columns, previous=columns)
        .groupBy("game", floor_time("event_time", MINUTE).alias("minute_start"))
        .agg(
            *(
                expr(
                    f"sum({build_contribution_sql(lead, '')} - {build_contribution_sql(lead, 'previous_')}) {lead}"
                )
                for lead in leads
            )
        )
    )
    totals = {lead: ordered.total(lead) for lead in leads}
    return ordered.scan(minute_deltas, ["game"], ["minute_start"], NO_CUTS, **totals)
