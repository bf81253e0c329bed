"""Mobility: trace lines to moves, distances, dwell times and travel modes.

A trace line is ``user_id`` plus a payload of moves joined by ',', each move
being ``time<TAB>from_site<TAB>to_site``. Moves are pooled per user over all
lines; per user and second only the smallest ``(from_site, to_site)`` is
kept, so results never depend on line order or repeated lines.

The "next move" of a move (needed for dwell and speed) is found without
sorting a user's whole history in one task: moves are windowed per user and
time bucket (a day unless set narrower), and only the first move of each
(user, bucket) is passed to the previous bucket through a per-(user, bucket)
table. A user holding a third of all moves is therefore spread over as many
tasks as they have active buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.geo import great_circle_km, round_half_up_4, travel_mode
from cellpulse.functions.times import format_ntz, ntz_from_ms, ntz_hour, ntz_seconds, packed_moves
from cellpulse.operators.common import sized_broadcast
from cellpulse.session import materialize

MOVE_COLUMNS = ["user_id", "move_time", "from_site", "to_site"]
MODE_COLUMNS = MOVE_COLUMNS + ["distance_km", "stay_sec", "speed_kmh", "travel_mode"]
# Lookup tables above this many rows are joined with a shuffle instead.
MAX_BROADCAST_SITES = 2_000_000
MAX_BROADCAST_USERS = 2_000_000
# Trace text of one user, some 30,000 moves, up to which one task annotates all of it.
ACTIVE_CHARS = 1_000_000

MOVE_STRUCT = "struct<move_time:timestamp_ntz,from_site:string,to_site:string>"


def explode_moves(traces: DataFrame, keep_users: bool = False) -> DataFrame:
    """One row per usable move piece: ``(user_id, move_time, from_site, to_site)``.

    ``move_time`` is NULL where the time does not parse. With ``keep_users``
    every user also yields at least one row (all NULL when no piece is
    usable), so users without a valid move survive later grouping.
    """
    exploder = F.inline_outer if keep_users else F.inline
    return traces.select("user_id", exploder(packed_moves("payload")))


def valid_moves(raw: DataFrame) -> DataFrame:
    """Typed moves; moves whose time does not parse are dropped.

    The filter reads the generator's output, so Spark cannot push it below
    the parsing and evaluate the parse twice.
    """
    return raw.where(F.col("move_time").isNotNull())


def dedupe_moves(moves: DataFrame, extra_keys=()) -> DataFrame:
    """One move per user and second: the smallest ``(from_site, to_site)``."""
    best = F.min(F.struct("from_site", "to_site")).alias("_m")
    grouped = moves.groupBy("user_id", *extra_keys, "move_time").agg(best)
    return grouped.select("user_id", *extra_keys, "move_time",
                          F.col("_m.from_site").alias("from_site"),
                          F.col("_m.to_site").alias("to_site"))


def trace_moves(traces: DataFrame) -> DataFrame:
    """Typed, de-duplicated moves: one row per (user_id, move_time)."""
    return dedupe_moves(valid_moves(explode_moves(traces)))


def site_lookup(cell_sites: DataFrame) -> DataFrame:
    """Current coordinates per site: the line with the largest ``line_no`` wins."""
    latest = F.max_by(F.struct("lng", "lat"), "line_no").alias("_c")
    return (cell_sites.groupBy("site_id").agg(latest)
            .select("site_id", F.col("_c.lng").alias("lng"), F.col("_c.lat").alias("lat")))


def locate_moves(moves: DataFrame, sites: DataFrame, bound_from: DataFrame | None = None) -> DataFrame:
    """Attach coordinates to both ends of each move; unknown sites get NULLs.

    ``bound_from`` may name the raw site list the lookup was built from, whose
    row count bounds the lookup's size more cheaply.
    """
    lookup = sized_broadcast(sites.select("site_id", "lng", "lat"), MAX_BROADCAST_SITES, bound_from)
    src = lookup.select(F.col("site_id").alias("from_site"), F.col("lng").alias("from_lng"),
                        F.col("lat").alias("from_lat"))
    dst = lookup.select(F.col("site_id").alias("to_site"), F.col("lng").alias("to_lng"),
                        F.col("lat").alias("to_lat"))
    return moves.join(src, "from_site", "left").join(dst, "to_site", "left")


def move_distance(moves: DataFrame, sites: DataFrame, whole_km: bool = True,
                  bound_from: DataFrame | None = None) -> DataFrame:
    """Add ``distance_km``: -1.0 if either site is unknown, else the great-circle
    distance rounded half up to four decimals, then truncated to whole km
    when ``whole_km`` is set."""
    located = locate_moves(moves, sites, bound_from)
    km = round_half_up_4(great_circle_km(F.col("from_lng"), F.col("from_lat"),
                                         F.col("to_lng"), F.col("to_lat")))
    if whole_km:
        km = F.floor(km).cast("double")
    known = F.col("from_lat").isNotNull() & F.col("to_lat").isNotNull()
    dist = F.when(known, km).otherwise(F.lit(-1.0))
    return located.withColumn("distance_km", dist).drop("from_lng", "from_lat", "to_lng", "to_lat")


# Width of the time buckets that spread one user's moves over tasks.
DAY_SECONDS = 86_400


def _bucket(bucket_seconds: int, ts="move_time"):
    return F.floor(ntz_seconds(F.col(ts)) / F.lit(bucket_seconds))


def with_next_move(moves: DataFrame, carry: list) -> DataFrame:
    """Add ``_next``: the user's next move (its time and ``carry`` columns).

    ``moves`` may carry a ``_bucket`` column (a time bucket). Within a
    (user, bucket) the next move comes from ``lead``; the last move of a
    bucket takes the first move of the user's next non-empty bucket from a
    table with one row per (user, bucket). Without that column a user's whole
    history is one bucket.
    """
    nxt = F.struct(F.col("move_time").alias("t"), *[F.col(c).alias(c) for c in carry])
    if "_bucket" not in moves.columns:
        return moves.withColumn("_next", F.lead(nxt).over(Window.partitionBy("user_id").orderBy("move_time")))
    w = Window.partitionBy("user_id", "_bucket").orderBy("move_time")
    inside = moves.withColumn("_next", F.lead(nxt).over(w))
    firsts = inside.groupBy("user_id", "_bucket").agg(F.min(nxt).alias("_first"))
    wb = Window.partitionBy("user_id").orderBy("_bucket")
    following = firsts.select("user_id", "_bucket",
                              F.lead("_first").over(wb).alias("_next_bucket"))
    joined = inside.join(following, ["user_id", "_bucket"], "left")
    return (joined.withColumn("_next", F.coalesce("_next", "_next_bucket"))
            .drop("_next_bucket"))


def annotated_moves(moves: DataFrame, cell_sites: DataFrame, whole_km: bool = True,
                    sites: DataFrame | None = None, bucket_seconds: int | None = DAY_SECONDS,
                    carry: tuple = ("distance_km",)) -> DataFrame:
    """Typed moves with distance, dwell, speed and mode, their ``_bucket`` and ``_next`` move.

    Moves are shuffled once, by (user, time bucket); the de-duplication, the
    window and the hand-over to the next bucket all reuse that partitioning.
    Narrower buckets spread a very active user over more tasks at the cost
    of a larger hand-over table. ``bucket_seconds=None`` keeps each user's moves
    together, without a ``_bucket``, for results that need them together anyway.
    ``sites`` may pass an already built :func:`site_lookup` table. ``_next`` holds
    the ``carry`` columns, the distance among them.
    """
    raw = moves.select(*MOVE_COLUMNS).where("user_id is not null and move_time is not null")
    buckets = () if bucket_seconds is None else ("_bucket",)
    if buckets:
        raw = raw.withColumn("_bucket", _bucket(bucket_seconds))
    kept = dedupe_moves(raw.repartition("user_id", *buckets), extra_keys=buckets)
    if sites is None:
        sites = site_lookup(cell_sites)
    with_dist = move_distance(kept, sites, whole_km=whole_km, bound_from=cell_sites)
    with_next = with_next_move(with_dist, list(carry))
    stay = ntz_seconds(F.col("_next.t")) - ntz_seconds(F.col("move_time"))
    speed = F.col("_next.distance_km") * 3600 / F.col("stay_sec")
    return (with_next.withColumn("stay_sec", stay.cast("bigint"))
            .withColumn("speed_kmh", speed.cast("double"))
            .withColumn("travel_mode", travel_mode(F.col("speed_kmh"))))


def modes_from_moves(moves: DataFrame, cell_sites: DataFrame, whole_km: bool = True,
                     sites: DataFrame | None = None,
                     bucket_seconds: int | None = DAY_SECONDS) -> DataFrame:
    """Travel modes from typed moves (before the one-per-second rule is applied)."""
    return annotated_moves(moves, cell_sites, whole_km, sites, bucket_seconds).select(*MODE_COLUMNS)


def travel_modes(traces: DataFrame, cell_sites: DataFrame, whole_km: bool = True,
                 bucket_seconds: int | None = DAY_SECONDS) -> DataFrame:
    """Per kept move: distance, dwell until the next move, speed and travel mode.

    Speed is the next move's distance over this move's dwell; a user's
    last move has NULL dwell, speed and mode.
    """
    return modes_from_moves(valid_moves(explode_moves(traces)), cell_sites, whole_km,
                            bucket_seconds=bucket_seconds)


def move_text(time_col="move_time", from_col="from_site", to_col="to_site"):
    """'yyyy-MM-dd HH:mm:ss<TAB>from<TAB>to' for one move."""
    return F.concat_ws("\t", format_ntz(F.col(time_col)), F.col(from_col), F.col(to_col))


def merge_trajectories(traces: DataFrame) -> DataFrame:
    """One row per user in ``traces``: their kept moves in time order and as text.

    The text joins the moves with ',' and is valid trace input again; a
    user with no valid move gets an empty array and empty text.
    """
    raw = valid_moves(explode_moves(traces))
    moves = dedupe_moves(raw)
    as_struct = F.struct("move_time", "from_site", "to_site")
    users = traces.select("user_id", F.lit(None).cast(MOVE_STRUCT).alias("_m"))
    rows = moves.select("user_id", as_struct.alias("_m")).unionByName(users)
    grouped = rows.groupBy("user_id").agg(F.array_sort(F.collect_list("_m")).alias("moves"))
    text = F.array_join(
        F.transform("moves", lambda m: F.concat_ws("\t", format_ntz(m["move_time"]),
                                                   m["from_site"], m["to_site"])), ",")
    return grouped.select("user_id", "moves", text.alias("text"))


def annotated_trajectories(traces: DataFrame, cell_sites: DataFrame, active_chars: int = ACTIVE_CHARS) -> DataFrame:
    """One text line per user: moves with distance, and dwell and mode on all but the last.

    Moves are gathered by user before they are annotated, so they are shuffled once.
    Only users with more than ``active_chars`` characters of trace text are first spread
    over tasks by day and gathered as text.
    """
    chars = F.coalesce(F.sum(F.length("payload")), F.lit(0))
    users = traces.groupBy("user_id").agg((chars > active_chars).alias("active"))
    users = materialize(users, "trace-users")
    active = sized_broadcast(users.where("active").select("user_id"), MAX_BROADCAST_USERS)
    lines = _trajectory_lines(traces.join(active, "user_id", "left_anti"), users.where("not active"), cell_sites, None)
    return lines.union(_trajectory_lines(traces.join(active, "user_id", "left_semi"), users.where("active"),
                                         cell_sites, DAY_SECONDS))


def _trajectory_lines(traces: DataFrame, users: DataFrame, cell_sites: DataFrame,
                      bucket_seconds: int | None) -> DataFrame:
    modes = travel_modes(traces, cell_sites, whole_km=True, bucket_seconds=bucket_seconds)
    head = F.concat_ws("\t", format_ntz(F.col("move_time")), F.col("from_site"),
                       F.col("to_site"), F.col("distance_km").cast("string"))
    tail = F.concat(F.lit("\t"), F.col("stay_sec").cast("string"), F.lit("\t"),
                    F.col("travel_mode"), F.lit("\t"))
    piece = F.when(F.col("stay_sec").isNull(), head).otherwise(F.concat(head, tail))
    pieces = modes.select("user_id", F.struct("move_time", piece.alias("p")).alias("_m"))
    # Dealt as the moves are, so that both meet without another shuffle.
    users = users.repartition("user_id").select("user_id", F.lit(None).cast(
        "struct<move_time:timestamp_ntz,p:string>").alias("_m"))
    grouped = pieces.unionByName(users).groupBy("user_id").agg(
        F.array_sort(F.collect_list("_m")).alias("_ms"))
    return grouped.select("user_id",
                          F.array_join(F.transform("_ms", lambda m: m["p"]), ",").alias("trajectory"))


def unknown_sites(moves: DataFrame, cell_sites: DataFrame) -> DataFrame:
    """Site ids used by kept moves but missing from the site list."""
    used = moves.select("user_id", F.explode(F.array_distinct(F.array("from_site", "to_site")))
                        .alias("site_id"))
    known = sized_broadcast(cell_sites.select("site_id").distinct(), MAX_BROADCAST_SITES,
                            bound_from=cell_sites)
    missing = used.join(known, "site_id", "left_anti")
    return (missing.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("users")))


def trajectory_stats(modes: DataFrame) -> DataFrame:
    """Per user: moves, distinct cells, km between known cells, time covered."""
    ends = modes.select("*", F.posexplode(F.array("from_site", "to_site")).alias("_p", "_site"))
    first = F.col("_p") == 0
    return (ends.groupBy("user_id")
            .agg(F.count_if(first).alias("moves"),
                 F.count_distinct("_site").alias("cells"),
                 F.coalesce(F.sum(F.when(first & (F.col("distance_km") >= 0), F.col("distance_km"))),
                            F.lit(0.0)).alias("known_km"),
                 F.coalesce(F.sum(F.when(first, F.col("stay_sec"))), F.lit(0)).cast("bigint")
                 .alias("tracked_sec"),
                 F.count_if(first & (F.col("distance_km") == -1.0)).alias("unknown_moves")))


def od_matrix(moves: DataFrame) -> DataFrame:
    """Hourly origin-destination counts of moves between different cells."""
    hour = ntz_hour(F.col("move_time"))
    return (moves.where(F.col("from_site") != F.col("to_site"))
            .groupBy(hour.alias("hour"), "from_site", "to_site")
            .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("users")))


def cell_dwell(modes: DataFrame) -> DataFrame:
    """Per cell stayed at (a move's to_site): stops, distinct users, seconds stayed."""
    return (modes.where(F.col("stay_sec").isNotNull())
            .groupBy(F.col("to_site").alias("site_id"))
            .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("user_id").alias("users"),
                 F.sum("stay_sec").cast("bigint").alias("dwell_sec")))


def mode_share_daily(modes: DataFrame) -> DataFrame:
    """Moves and distinct users per day and travel mode."""
    return (modes.where(F.col("travel_mode").isNotNull())
            .groupBy(F.to_date("move_time").alias("day"), "travel_mode")
            .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("users")))


def state_as_traces(state: DataFrame) -> DataFrame:
    """Merged trajectories ``(user_id, text)`` read back as trace lines."""
    return state.select("user_id", F.col("text").alias("payload"))


def incremental_merge(state: DataFrame, new_traces: DataFrame) -> DataFrame:
    """Merge new trace lines into earlier merged trajectories.

    The earlier state's text is valid trace input, so merging it with the
    new lines equals merging all lines at once.
    """
    return merge_trajectories(state_as_traces(state).unionByName(
        new_traces.select("user_id", "payload")))


def user_trips(traces: DataFrame, cell_sites: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Trips: unbroken runs of legs on which the user did not stay.

    A leg leads from one kept move to the next and has the mode that
    :func:`travel_modes` gives to the first of them. Runs are gathered within
    each (user, time bucket). Legs with equally many stays before them, counted
    over the user's whole history, are one trip, which joins the runs that touch
    at the border of two buckets.
    """
    moves = annotated_moves(valid_moves(explode_moves(traces)), cell_sites, bucket_seconds=bucket_seconds,
                            carry=("from_site", "to_site", "distance_km"))
    stay = (F.col("mode") == "stay").cast("bigint")
    legs = moves.where(F.col("_next").isNotNull()).select(
        "user_id", "_bucket", F.col("move_time").alias("start_time"), F.col("_next.t").alias("end_time"),
        F.col("_next.from_site").alias("from_site"), F.col("_next.to_site").alias("to_site"),
        F.col("_next.distance_km").alias("distance_km"), F.col("travel_mode").alias("mode"))
    order = Window.partitionBy("user_id", "_bucket").orderBy("start_time")
    legs = legs.withColumn("_stays", F.sum(stay).over(order))
    runs = legs.groupBy("user_id", "_bucket", "_stays").agg(
        F.min(F.when(stay == 0, F.struct("start_time", "from_site"))).alias("first"),
        F.max(F.when(stay == 0, F.struct("end_time", "to_site"))).alias("last"),
        F.count_if(stay == 0).alias("legs"), F.sum(F.when(stay == 0, F.col("distance_km"))).alias("distance_km"),
        F.array_sort(F.collect_list(F.when(stay == 0, F.struct("start_time", "mode")))).alias("modes"))
    stays = runs.groupBy("user_id", "_bucket").agg(F.max("_stays").alias("_n"))
    earlier = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    stays = stays.select("user_id", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    trips = (runs.where("legs > 0").join(stays, ["user_id", "_bucket"])
             .groupBy("user_id", (F.col("_earlier") + F.col("_stays")).alias("_trip"))
             .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("legs").alias("legs"),
                  F.sum("distance_km").alias("distance_km"),
                  F.flatten(F.array_sort(F.collect_list("modes"))).alias("modes")))
    return trips.select("user_id", "first.start_time", "last.end_time", "first.from_site", "last.to_site",
                        "legs", "distance_km", F.transform("modes", lambda m: m["mode"]).alias("modes"))


def phone_sightings(calls: DataFrame, texts: DataFrame) -> DataFrame:
    """(user_id, move_time, cell): who was seen where, to the second, by calls and messages.

    A call is seen from both ends. A sighting without user, cell or time is
    left out; the other end of its call stays.
    """
    ends = F.array(
        F.struct(F.col("from_id").alias("user_id"), F.col("call_time").alias("ms"),
                 F.col("send_location").cast("string").alias("cell")),
        F.struct(F.col("to_id").alias("user_id"), F.col("call_time").alias("ms"),
                 F.col("receive_location").cast("string").alias("cell")))
    seen = calls.select(F.inline(ends)).union(
        texts.select("user_id", F.col("text_time").alias("ms"), F.col("location").alias("cell")))
    return (seen.where("user_id is not null and ms is not null and cell is not null")
            .select("user_id", ntz_from_ms("ms").alias("move_time"), "cell"))


def phone_traces(calls: DataFrame, texts: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Moves between the cells at which calls and messages saw each user.

    Of a user's sightings in one second the smallest cell counts. Each one but
    the first is a move from the cell of the one before, however long ago that
    was. Sightings are shuffled once, by (user, time bucket).
    """
    seen = phone_sightings(calls, texts).withColumn("_bucket", _bucket(bucket_seconds))
    kept = (seen.repartition("user_id", "_bucket").groupBy("user_id", "_bucket", "move_time")
            .agg(F.min("cell").alias("cell")))
    moves = with_next_move(kept, ["cell"]).where(F.col("_next").isNotNull())
    return moves.select("user_id", F.col("_next.t").alias("move_time"), F.col("cell").alias("from_site"),
                        F.col("_next.cell").alias("to_site"))


def trace_lines(moves: DataFrame) -> DataFrame:
    """(user_id, payload): moves packed into trace lines, one for each user and day.

    Site ids must not hold commas, tabs or line breaks, which trace lines use between fields.
    """
    packed = F.struct("move_time", move_text().alias("text"))
    lines = moves.groupBy("user_id", F.to_date("move_time").alias("day")).agg(
        F.array_sort(F.collect_list(packed)).alias("moves"))
    return lines.select("user_id", F.array_join(F.transform("moves", lambda m: m["text"]), ",").alias("payload"))
