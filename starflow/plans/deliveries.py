"""Log deliveries as loads of their own: taking one back, and what each changed.

The files whose names begin with the same date are one delivery. Its lines are staged
under its own load id, and so are the facts that they make, yet one job per table
writes all deliveries. Taking one back drops its partitions. Only users and times,
which deliveries share, are compared with the events that remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators import star
from starflow.operators.keys import with_surrogate_key
from starflow.operators.revisions import delivery_date, first_plays, revisions
from starflow.plans import pipeline as P
from starflow.plans.warehouse import LOAD_COLUMN, Warehouse, new_load_id
from starflow.schemas import ARTISTS, BAD_LINES, EVENT_STG, FIRST_PLAYS, PLAY_REVISIONS, SONG_STG, SONGPLAYS, SONGS, TIME, USERS
from starflow.session import stored
from starflow.sources import eventlog
from starflow.sources.eventlog import LoadError

#: How the ids of these loads begin; the date follows, or nothing where a file has none.
DELIVERY = "delivery-"
#: The report as it stands.
DAILY_PLAYS = "daily_plays"


def load_deliveries(wh: Warehouse, lines: DataFrame, manifest: DataFrame, songs: DataFrame) -> None:
    """Stage log lines by delivery, bad ones in quarantine, and catalogue rows, then fill the star."""
    parsed = P.judged(eventlog.parse_log_lines(lines, eventlog.manifest_paths(manifest))).withColumn(
        LOAD_COLUMN, F.concat(F.lit(DELIVERY), delivery_date()))
    good = F.col("reason").isNull()
    P.guarded_write(wh, eventlog.rows_where(parsed, good, [*EVENT_STG.columns, LOAD_COLUMN]), EVENT_STG)
    P.guarded_write(wh, eventlog.rows_where(parsed, ~good & (F.col("reason") != "empty"), [*BAD_LINES.columns, LOAD_COLUMN]), BAD_LINES)
    load_id = new_load_id()
    P.stage_songs(wh, songs, load_id)
    facts = star.songplays(wh.read_with_load(EVENT_STG), wh.read(SONG_STG), LOAD_COLUMN)
    P.guarded_write(wh, with_surrogate_key(wh.arranged(facts, SONGPLAYS), "songplayId", P.next_key(wh, load_id)), SONGPLAYS)
    P.populate_star(wh, load_id, (USERS, SONGS, ARTISTS, TIME))


def withdraw(wh: Warehouse, dates: list[str]) -> DataFrame:
    """Take back the deliveries of some dates (yyyy-mm-dd): rows removed and left per table.

    Copies of their lines in other deliveries stay, with their facts and keys. Event
    staging comes last: a withdrawal that stops can be repeated.
    """
    loads = [DELIVERY + d for d in dates]
    withdrawn = wh.spark.createDataFrame([(x,) for x in loads], f"{LOAD_COLUMN} string")
    staged = wh.read_with_load(EVENT_STG)
    gone, rest = staged.where(F.col(LOAD_COLUMN).isin(loads)), staged.where(~F.col(LOAD_COLUMN).isin(loads))
    removed = {spec: wh.delete(spec, withdrawn, LOAD_COLUMN) for spec in (SONGPLAYS, BAD_LINES)}
    for spec, build in ((USERS, star.users), (TIME, star.time)):
        removed[spec] = wh.delete(spec, stored(build(gone).subtract(build(rest)), "withdrawn"), *spec.columns)
    removed[EVENT_STG] = wh.delete(EVENT_STG, withdrawn, LOAD_COLUMN)
    removed |= {spec: (0, wh.count(spec)) for spec in (SONGS, ARTISTS)}
    order = (EVENT_STG, BAD_LINES, SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
    return wh.spark.createDataFrame([(P.STAGING_NAMES.get(s.name, s.name), *removed[s]) for s in order],
                                    "table_name string, rows_removed bigint, rows_left bigint")


def update_daily_plays(wh: Warehouse, lines: DataFrame, manifest: DataFrame) -> None:
    """Bring the daily report up to date with delivered log lines and record what they changed.

    Lines delivered before change nothing. Only the days of new plays are counted
    again. Raises LoadError for new plays of a delivery not later than those
    already counted: figures on record would no longer be what was reported then.
    """
    for spec in (FIRST_PLAYS, PLAY_REVISIONS):
        wh.create(spec)
    finished = wh.read_with_load(PLAY_REVISIONS).select(LOAD_COLUMN).distinct()
    known = wh.read_with_load(FIRST_PLAYS).join(finished, LOAD_COLUMN, "left_semi")    # a stopped update counts for nothing
    plays = first_plays(eventlog.parse_log_lines(lines, eventlog.manifest_paths(manifest)))
    new = stored(plays.join(known, list(FIRST_PLAYS.key), "left_anti"), "new-plays")
    earliest, latest = new.agg(F.min("delivered")).first()[0], known.agg(F.max("delivered")).first()[0]
    if earliest is None:
        return
    if latest is not None and earliest <= latest:
        raise LoadError(f"the delivery of {earliest} has new plays, but that of {latest} was counted already")
    load_id = new_load_id()
    of_days = known.select(*FIRST_PLAYS.columns).join(new.select("day").distinct(), "day", "left_semi").select(*FIRST_PLAYS.columns)
    changed = stored(revisions(of_days.unionByName(new)).where(F.col("delivered") >= F.lit(earliest)), "revisions")
    P.guarded_write(wh, new, FIRST_PLAYS, load_id)
    P.guarded_write(wh, changed, PLAY_REVISIONS, load_id)
    figures = F.struct("plays", "listeners", "sessions")
    wh.write_version(wh.read(PLAY_REVISIONS).groupBy("day").agg(F.max_by(figures, "revision").alias("now")).select("day", "now.*"), DAILY_PLAYS)
