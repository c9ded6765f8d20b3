"""Radiography grids: building, attenuation, detector readings, state files and replay.

A grid has ``n_rows x n_cols`` cells and two layers: layer 0 holds the ray
intensity (the source value in column 0) and layer 1 the attenuation
coefficient.  A ray crosses each row from column 0; the intensity left after
the cells it has entered is ``I0 * exp(-sum(mu))`` (the closed form of the
cell automaton's rule).  Column 0's own coefficient never counts.

Dense grids are generated in two steps - rows first, redistributed across
the cluster, then the columns of each row - so one large grid is built by
many tasks.  Replays expand each cell's change log into frame ranges and
never join cells against frames within a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions import ordered, paths
from tracelens.functions.decode import NUMBER, decode_address, element, plain_decimal
from tracelens.session import checkpoint_table

# A stored grid takes far less space than its rows in memory, so its size on disk must not get it broadcast.
SHUFFLED = "merge"
# For the same reason a replay is divided by cells: a task takes about so many.
CELLS_PER_TASK = 1 << 18

DEFAULT_MU = 0.1
DEFAULT_INTENSITY = 1.0
INTENSITY, COEFFICIENT = 0, 1

CELL_LINE = rf"^\(\s*([0-9]+)\s*,\s*([0-9]+)\s*,\s*([0-9]+)\s*\)\s*=\s*({NUMBER})$"
CELL_KEY = ["row", "col", "layer"]


def obstacle_coefficients(obstacles: DataFrame, materials: DataFrame) -> DataFrame:
    """Each obstacle row with its usable coefficient ``coef`` (null when unusable).

    A non-negative ``mu`` wins; a null ``mu`` takes the coefficient of the
    material named by the row (trimmed, lower case).  Negative coefficients
    are rejected.  ``materials`` is a fixed lookup table, so it is broadcast.
    """
    lookup = materials.select(F.col("material").alias("_name"), F.col("mu").alias("_material_mu"))
    with_material = obstacles.withColumn("_name", F.lower(F.trim("material"))).join(
        F.broadcast(lookup), "_name", "left"
    )
    coef = F.when(F.col("mu").isNotNull(), F.when(F.col("mu") >= 0, F.col("mu"))).otherwise(
        F.when(F.col("_material_mu") >= 0, F.col("_material_mu"))
    )
    return with_material.withColumn("coef", coef).drop("_name")


def _grid_specs(specs: DataFrame) -> DataFrame:
    return specs.select(
        "grid_id", "n_rows", "n_cols",
        F.coalesce("default_mu", F.lit(DEFAULT_MU)).alias("default_mu"),
        F.coalesce("intensity", F.lit(DEFAULT_INTENSITY)).alias("intensity"),
    )


def grid_cells(specs: DataFrame) -> DataFrame:
    """One row per cell ``(grid_id, row, col)`` of every grid, with its spec columns.

    Rows are generated first and hash-redistributed over the cluster's cores
    before columns are generated, so a single large grid is not built by one
    task.  The explicit partition count, the session's, keeps adaptive execution
    from merging the (tiny) row table back into one partition.
    """
    spark = specs.sparkSession
    rows = _grid_specs(specs).where((F.col("n_rows") > 0) & (F.col("n_cols") > 0)).withColumn(
        "row", F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1))
    )
    spread = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "grid_id", "row")
    return spread.withColumn("col", F.explode(F.sequence(F.lit(0), F.col("n_cols") - 1)))


def dense_cells(specs: DataFrame, obstacles: DataFrame, materials: DataFrame) -> DataFrame:
    """Every cell of every grid: ``grid_id, row, col, mu, i0``.

    ``mu`` is the largest usable obstacle coefficient of the cell, else the
    grid default; ``i0`` the source intensity of its grid.  Obstacles outside
    their grid are ignored.
    """
    cells = grid_cells(specs)
    coefs = (
        obstacle_coefficients(obstacles, materials)
        .where(F.col("coef").isNotNull())
        .groupBy("grid_id", "row", "col")
        .agg(F.max("coef").alias("_coef"))
    )
    dense = cells.join(coefs.hint(SHUFFLED), ["grid_id", "row", "col"], "left")
    mu = F.coalesce("_coef", "default_mu")
    return dense.select("grid_id", "row", "col", mu.alias("mu"), F.col("intensity").alias("i0"))


def build_grid(specs: DataFrame, obstacles: DataFrame, materials: DataFrame) -> DataFrame:
    """Dense two-layer grids: ``grid_id, row, col, layer, value``.

    Layer 0 is the intensity in column 0 and 0.0 elsewhere, layer 1 the
    coefficient of :func:`dense_cells`.
    """
    layer0 = F.when(F.col("col") == 0, F.col("i0")).otherwise(F.lit(0.0))
    return dense_cells(specs, obstacles, materials).select(
        "grid_id", "row", "col",
        F.explode(F.array(
            F.struct(F.lit(INTENSITY).alias("layer"), layer0.alias("value")),
            F.struct(F.lit(COEFFICIENT).alias("layer"), F.col("mu").alias("value")),
        )).alias("_c"),
    ).select("grid_id", "row", "col", F.col("_c.layer").alias("layer"), F.col("_c.value").alias("value"))


def cells_of_layers(grid: DataFrame) -> DataFrame:
    """The cells of a stored two-layer grid, as :func:`dense_cells` gives them."""
    cells = grid.groupBy("grid_id", "row", "col").agg(
        F.max(F.when(F.col("layer") == COEFFICIENT, F.col("value"))).alias("mu"),
        F.max(F.when(F.col("layer") == INTENSITY, F.col("value"))).alias("_i"),
    )
    source = cells.where(F.col("col") == 0).select("grid_id", "row", F.col("_i").alias("i0"))
    return cells.drop("_i").join(source, ["grid_id", "row"], "left")


def attenuation_profile(cells: DataFrame) -> DataFrame:
    """Intensity left at every cell as the ray crosses its row.

    ``depth`` is the sum of coefficients over columns 1..col of the row;
    ``intensity = I0 * exp(-depth)``.  Rows are independent, so the running
    sum is a window partitioned by ``(grid_id, row)``: a grid row, never a
    whole grid, per window partition.
    """
    along = Window.partitionBy("grid_id", "row").orderBy("col").rowsBetween(Window.unboundedPreceding, 0)
    entered = F.when(F.col("col") >= 1, F.col("mu")).otherwise(F.lit(0.0))
    return cells.withColumn("depth", F.sum(entered).over(along)).select(
        "grid_id", "row", "col", "mu", "depth", (F.col("i0") * F.exp(-F.col("depth"))).alias("intensity")
    )


def radiography_scan(cells: DataFrame) -> DataFrame:
    """Detector reading of every row: intensity reaching the last column.

    Only the row total of coefficients is needed, so this is a grouped sum
    rather than a window.
    """
    return (
        cells.groupBy("grid_id", "row")
        .agg(
            F.sum(F.when(F.col("col") >= 1, F.col("mu")).otherwise(F.lit(0.0))).alias("depth"),
            F.max("i0").alias("_i0"),
        )
        .select("grid_id", "row", "depth", (F.col("_i0") * F.exp(-F.col("depth"))).alias("reading"))
    )


def detector_rule_comparison(cells: DataFrame) -> DataFrame:
    """Detector readings under both rules for the last column of a row.

    It either attenuates once more or copies its left neighbour.  A row of
    one column reads its source intensity either way.
    """
    inner = F.when(F.col("col") >= 1, F.col("mu")).otherwise(F.lit(0.0))
    rows = cells.groupBy("grid_id", "row").agg(
        F.max(F.struct("col", "mu")).alias("_last"), F.sum(inner).alias("_depth"), F.max("i0").alias("_i0")
    )
    last = F.when(F.col("_last.col") >= 1, F.col("_last.mu")).otherwise(F.lit(0.0))
    return rows.select(
        "grid_id", "row", F.col("_last.mu").alias("last_mu"),
        (F.col("_i0") * F.exp(-F.col("_depth"))).alias("attenuated_reading"),
        (F.col("_i0") * F.exp(last - F.col("_depth"))).alias("copied_reading"),
    )


def reject_negative_coefficients(grid: DataFrame) -> DataFrame:
    """Raise ``ValueError`` if any coefficient is negative (no rule advances such a ray)."""
    bad = grid.where((F.col("layer") == COEFFICIENT) & (F.col("value") < 0)).limit(1).count()
    if bad:
        raise ValueError("grid has a negative attenuation coefficient")
    return grid


def stack_slices(scans: DataFrame, specs: DataFrame, layout: DataFrame) -> DataFrame:
    """Stack detector readings, one slice per layout entry, rotated a quarter turn anticlockwise.

    ``layout`` is ``(slice, grid_id)``; a grid may repeat.  Each reading of
    row r becomes the pixel ``(n_rows - 1 - r, slice)``.  Unknown grids give
    nothing.
    """
    sized = scans.join(specs.select("grid_id", "n_rows"), "grid_id")
    return layout.join(sized, "grid_id").select(
        (F.col("n_rows") - 1 - F.col("row")).cast("int").alias("out_row"),
        F.col("slice").cast("int").alias("out_col"),
        "grid_id",
        F.col("reading").alias("value"),
    )


def ordered_layout(grids: DataFrame) -> DataFrame:
    """Number grids as slices 0, 1, ... in ascending ``grid_id`` order.

    Ids are sorted across the cluster and numbered within each sorted part,
    so a long grid list is not ranked in one task, however alike its ids are.
    """
    ids = grids.select("grid_id").distinct().repartitionByRange("grid_id").withColumn("_part", F.spark_partition_id())
    # Stored, since the parts must stay as they are when read twice.
    ranked = ordered.ranked(checkpoint_table(grids.sparkSession, ids, "grid-order"), [], [F.col("grid_id")], "_part", "_n")
    return ranked.select((F.col("_n") - 1).cast("int").alias("slice"), "grid_id")


def grid_state_lines(grid: DataFrame) -> DataFrame:
    """State-file lines ``(row,col,layer) = value`` numbered per grid in column, row, layer order.

    Values are written in plain decimal with the shortest round-trip digits.
    The numbering is a bucketed rank by column, so a large grid is numbered
    in parallel.
    """
    text = F.format_string("(%d,%d,%d) = %s", "row", "col", "layer", plain_decimal("value"))
    keyed = grid.withColumn("line", text)
    ranked = ordered.ranked(
        keyed, ["grid_id"], [F.col("col"), F.col("row"), F.col("layer")], "col", "line_no"
    )
    return ranked.select("grid_id", "line_no", "line")


def parse_grid_lines(val_lines: DataFrame) -> DataFrame:
    """Every non-blank state-file line with its cell and value, or ``error`` set."""
    text = F.regexp_replace("line", r"^\s+|\s+$", "")
    ok = text.rlike(CELL_LINE)

    def part(i: int):
        return F.regexp_extract(text, CELL_LINE, i)

    return val_lines.where(text != "").select(
        paths.grid_id("path").alias("grid_id"),
        "path",
        "line_no",
        F.when(ok, part(1).try_cast("int")).alias("row"),
        F.when(ok, part(2).try_cast("int")).alias("col"),
        F.when(ok, part(3).try_cast("int")).alias("layer"),
        F.when(ok, part(4).try_cast("double")).alias("value"),
        F.when(~ok, F.concat(F.lit("bad cell line: "), F.col("line"))).alias("error"),
    )


def read_grid(parsed: DataFrame) -> DataFrame:
    """Cell values of recorded grids; the latest good line per cell wins."""
    win = F.max_by(F.struct("value", "line_no"), "line_no")
    return (
        parsed.where(F.col("error").isNull() & F.col("row").isNotNull() & F.col("col").isNotNull()
                     & F.col("layer").isNotNull() & F.col("value").isNotNull())
        .groupBy("grid_id", *CELL_KEY)
        .agg(win.alias("_w"))
        .select("grid_id", *CELL_KEY, F.col("_w.value").alias("value"), F.col("_w.line_no").alias("line_no"))
    )


def obstacle_audit(obstacles: DataFrame, specs: DataFrame, materials: DataFrame) -> DataFrame:
    """One row per group of identical obstacle rows and each problem it has."""
    cols = ["grid_id", "row", "col", "material", "mu"]
    groups = obstacles.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    names = materials.select(F.col("material").alias("_name"), F.lit(True).alias("_known"))
    judged = (
        groups.withColumn("_name", F.lower(F.trim("material")))
        .join(F.broadcast(names), "_name", "left")
        .join(specs.select("grid_id", "n_rows", "n_cols", F.lit(True).alias("_grid")), "grid_id", "left")
    )
    outside = (F.col("row") < 0) | (F.col("row") >= F.col("n_rows")) | (F.col("col") < 0) | (F.col("col") >= F.col("n_cols"))
    problems = F.array(
        F.when(F.col("_grid").isNull(), F.lit("unknown_grid")),
        F.when(F.col("_grid").isNotNull() & outside, F.lit("outside_grid")),
        F.when(F.col("mu") < 0, F.lit("negative_mu")),
        F.when(F.col("material").isNotNull() & F.col("_known").isNull(), F.lit("unknown_material")),
        F.when(F.col("mu").isNull() & F.col("_known").isNull(), F.lit("no_coefficient")),
        F.when(F.col("n") > 1, F.lit("repeated")),
    )
    return judged.select(*cols, "n", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")).select(
        *cols, "problem", "n"
    )


def cell_updates(messages: DataFrame) -> DataFrame:
    """Output (Y) messages of cells as changes ``(time, row, col, layer, value)``.

    Only origins that decode to exactly three coordinates count.
    """
    addr = decode_address("model_origin")
    return (
        messages.where(F.col("message_type") == "Y")
        .withColumn("_coords", addr["coords"])
        .where(F.size("_coords") == 3)
        .select(
            "run_id", "path", "line_no", "time_us",
            F.get("_coords", 0).alias("row"), F.get("_coords", 1).alias("col"), F.get("_coords", 2).alias("layer"),
            element("value", 0).alias("value"),
        )
    )


def ticks(messages: DataFrame, rows_per_bucket: int = 1 << 16) -> DataFrame:
    """Frame times of each run: distinct collect (@) times without the earliest, numbered from 1."""
    times = messages.where(F.col("message_type") == "@").select("run_id", "time_us").distinct()
    bucketed = ordered.with_buckets(times, ["run_id"], "time_us", rows_per_bucket)
    ranked = ordered.ranked(bucketed, ["run_id"], [F.col("time_us")], "_bucket", "_rank")
    return ranked.where(F.col("_rank") > 1).select(
        "run_id", (F.col("_rank") - 1).cast("int").alias("tick_no"), "time_us"
    )


def final_frame(updates: DataFrame, tick_times: DataFrame) -> DataFrame:
    """All cell updates of each run at its last tick, ties included."""
    last = tick_times.groupBy("run_id").agg(F.max("time_us").alias("time_us"))
    return updates.join(last, ["run_id", "time_us"]).select(
        "run_id", "path", "line_no", "time_us", "row", "col", "layer", "value"
    )


def cell_change_counts(updates: DataFrame) -> DataFrame:
    """Per run and cell: number of updates, first and last time, last value."""
    return updates.groupBy("run_id", *CELL_KEY).agg(
        F.count(F.lit(1)).alias("n_updates"),
        F.min("time_us").alias("first_us"),
        F.max("time_us").alias("last_us"),
        F.max_by("value", F.struct("time_us", "line_no")).alias("last_value"),
    )


def grid_frames(initial: DataFrame, updates: DataFrame, tick_times: DataFrame, rows_per_bucket: int = 1 << 16) -> DataFrame:
    """Replay each run's cell changes into the full grid at every frame.

    ``initial`` is ``run_id, row, col, layer, value``; frame 0 (time 0) is the
    initial grid and frames 1..n are the ticks.  A cell holds the value of its
    latest update (largest time, then line) at or before the frame time.

    Each update is mapped to the first frame it shows in, with a bucketed
    running maximum over tick numbers.  A cell's initial value and updates,
    in order, then become frame ranges ``[first, next_first)`` that are
    exploded directly into output rows, so a cell's history is shuffled and
    sorted once and no cells-by-frames join is ever formed.
    """
    key = ["run_id", *CELL_KEY]
    least = int(initial.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, initial.count() // CELLS_PER_TASK)

    # First frame showing an update at time t: the number of ticks before t, plus one
    # (frame 0 when t is not after time 0).
    probe = updates.select("run_id", "time_us").distinct().select(
        "run_id", "time_us", F.lit(0).alias("_kind"), F.lit(None).cast("int").alias("_tick")
    )
    marks = tick_times.select("run_id", "time_us", F.lit(1).alias("_kind"), F.col("tick_no").alias("_tick"))
    timeline = ordered.with_buckets(probe.unionByName(marks), ["run_id"], "time_us", rows_per_bucket)
    first_frame = (
        ordered.running(timeline, ["run_id"], [F.col("time_us"), F.col("_kind")], "_bucket", "_tick", "max", "_ticks_before")
        .where(F.col("_kind") == 0)
        .select(
            "run_id", "time_us",
            F.when(F.col("time_us") <= 0, F.lit(0)).otherwise(F.coalesce("_ticks_before", F.lit(0)) + 1).alias("_first"),
        )
    )
    changes = updates.join(first_frame, ["run_id", "time_us"]).select(*key, "value", "time_us", "line_no", "_first")
    no_time = F.lit(None).cast("long")
    start = initial.select(*key, "value", no_time.alias("time_us"), no_time.alias("line_no"), F.lit(None).cast("int").alias("_first"))

    # The initial value has no time, so it comes first; updates of cells without one are left out.
    in_order = f"partition by {', '.join(key)} order by time_us nulls first, line_no"
    last_frame = tick_times.groupBy("run_id").agg(F.max("tick_no").alias("_last_frame"))
    segments = (
        start.unionByName(changes).repartition(tasks, *key)
        .withColumns({
            "_time_of_first": F.expr(f"first(time_us) over ({in_order} rows unbounded preceding)"),
            "_next": F.expr(f"lead(_first) ignore nulls over ({in_order})"),
        })
        .where(F.col("_time_of_first").isNull())
        .join(last_frame, "run_id", "left")
        .select(*key, "value", F.coalesce("_first", F.lit(0)).alias("_from"),
                (F.coalesce("_next", F.coalesce("_last_frame", F.lit(0)) + 1) - 1).alias("_to"))
    )
    expanded = segments.where(F.col("_from") <= F.col("_to")).withColumn("frame_no", F.explode(F.sequence("_from", "_to")))
    frames = tick_times.select("run_id", F.col("tick_no").alias("frame_no"), F.col("time_us").alias("frame_us"))
    return expanded.join(frames, ["run_id", "frame_no"], "left").select(
        "run_id", F.col("frame_no").cast("int").alias("frame_no"), F.coalesce("frame_us", F.lit(0)).cast("long").alias("frame_us"), *CELL_KEY, "value"
    )


def interval_frames(initial: DataFrame, updates: DataFrame, interval_us: int) -> DataFrame:
    """Each run's grid at a fixed interval, one array of cell values for every grid row.

    ``initial`` is ``run_id, row, col, layer, value``, frame 0.  Frames follow
    at each multiple of ``interval_us``, up to the first at or after the run's
    last update; a cell has the value of its latest update (largest time, then
    line) by then.  Arrays reach from column 0 to the run's largest column,
    null where the grid has no cell.

    The frame that first shows an update follows from its time, so a cell's
    updates become ranges of frames directly: cells are never joined to frames.
    """
    key = ["run_id", *CELL_KEY]
    frame = F.greatest(F.ceil(F.col("time_us") / interval_us), F.lit(1)).cast("long")
    sizes = initial.groupBy("run_id").agg(F.max("col").alias("_last_col"))
    last = updates.groupBy("run_id").agg(F.max("time_us").alias("time_us")).select("run_id", frame.alias("_last"))
    sizes = sizes.join(last, "run_id", "left").fillna(0, ["_last"])

    # Cells that a row lacks are there too, with null for a value, so that all arrays are of one length.
    rows = initial.select("run_id", "layer", "row").distinct().join(sizes.select("run_id", "_last_col"), "run_id").withColumn("_zero", F.lit(0))
    columns = ordered.counted(rows, "_zero", "_last_col", "col").select("run_id", "row", F.col("col").cast("int").alias("col"), "layer")
    start = columns.join(initial.hint(SHUFFLED), key, "left").select(*key, F.lit(0).cast("long").alias("_from"), "value")
    latest = F.max_by("value", F.struct("time_us", "line_no")).alias("value")
    changes = updates.join(initial.select(*key).hint(SHUFFLED), key, "left_semi").groupBy(*key, frame.alias("_from")).agg(latest)
    following = F.lead("_from").over(Window.partitionBy(*key).orderBy("_from"))
    spans = start.unionByName(changes).withColumn("_next", following).join(sizes, "run_id")
    spans = spans.withColumn("_to", F.coalesce(F.col("_next") - 1, F.col("_last")))

    shown = ordered.counted(spans.select(*key, "value", "_from", "_to"), "_from", "_to", "frame_no")
    line = F.array_sort(F.collect_list(F.struct("col", "value")))
    return shown.groupBy("run_id", "frame_no", "layer", "row").agg(F.transform(line, lambda c: c.value).alias("values")).select(
        "run_id", F.col("frame_no").cast("int").alias("frame_no"), (F.col("frame_no") * interval_us).alias("frame_us"), "layer", "row", "values"
    )


def logged_detector(scans: DataFrame, updates: DataFrame, runs: DataFrame, specs: DataFrame) -> DataFrame:
    """Detector readings as each run logged them, next to those of the grid it was given.

    ``scans`` is :func:`radiography_scan`, ``updates`` :func:`cell_updates`
    and ``runs`` names each run's ``grid_id``.  One row per run and row of its
    specified grid; ``logged_reading`` is the last intensity that the run
    logged for the row's last column, null if there is none.
    """
    readings = runs.select("run_id", "grid_id").join(scans, "grid_id").join(specs.select("grid_id", (F.col("n_cols") - 1).alias("last_col")), "grid_id")
    logged = updates.where(F.col("layer") == INTENSITY).groupBy("run_id", "row", F.col("col").alias("last_col"))
    logged = logged.agg(F.max_by("value", F.struct("time_us", "line_no")).alias("logged_reading"))
    return readings.join(logged, ["run_id", "row", "last_col"], "left").select(
        "run_id", "grid_id", "row", "last_col", "reading", "logged_reading", (F.col("logged_reading") - F.col("reading")).alias("difference")
    )


# Share of a value by which a logged one may differ: logs have six digits.
READING_TOLERANCE = 1e-4


def compare_logged_readings(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """What each run's detector should read, by either rule for the last column, and what it logged.

    ``cells`` is the starting grid of each run (``run_id, row, col, layer,
    value``), of which any cell may be missing and counts as 0; ``updates``
    are its logged changes.  The last column is the largest of the run.
    """
    last = cells.groupBy("run_id").agg(F.max("col").alias("_last"))
    mu = F.when((F.col("layer") == COEFFICIENT) & (F.col("col") >= 1), F.col("value")).otherwise(0.0)
    source = F.when((F.col("layer") == INTENSITY) & (F.col("col") == 0), F.col("value"))
    rows = cells.join(last, "run_id").groupBy("run_id", "row", "_last").agg(
        F.coalesce(F.max(source), F.lit(0.0)).alias("_i0"), F.sum(mu).alias("_depth"), F.sum(F.when(F.col("col") < F.col("_last"), mu).otherwise(0.0)).alias("_inner")
    )
    logged = updates.where(F.col("layer") == INTENSITY).groupBy("run_id", "row", F.col("col").alias("_last"))
    logged = logged.agg(F.max_by("value", F.struct("time_us", "line_no")).alias("logged_reading"))
    fits = lambda reading: F.abs(F.col("logged_reading") - F.col(reading)) <= READING_TOLERANCE * F.abs(reading)
    verdict = (
        F.when(F.col("logged_reading").isNull(), "missing")
        .when(fits("attenuated_reading") & fits("copied_reading"), "both")
        .when(fits("attenuated_reading"), "attenuated")
        .when(fits("copied_reading"), "copied")
        .otherwise("neither")
    )
    readings = rows.join(logged, ["run_id", "row", "_last"], "left").select(
        "run_id", "row",
        (F.col("_i0") * F.exp(-F.col("_depth"))).alias("attenuated_reading"),
        (F.col("_i0") * F.exp(-F.col("_inner"))).alias("copied_reading"),
        "logged_reading",
    )
    return readings.withColumn("verdict", verdict)


# Relative tolerance for logged values, which the simulator prints rounded.
LOG_VALUE_TOLERANCE = 1e-6


def check_cell_rules(updates: DataFrame, cells: DataFrame, tolerance: float = LOG_VALUE_TOLERANCE) -> DataFrame:
    """Check every logged cell change of a grid run against what can happen to the cell.

    ``updates`` are the run's cell changes (``run_id, path, line_no,
    time_us, row, col, layer, value``) and ``cells`` the grid of each run
    (``run_id, row, col, mu, i0``).  An intensity cell may take the value that
    the ray brings it (:func:`attenuation_profile`), or drop to 0 once its
    right neighbour is lit, which the last column does not have; coefficient
    cells never change.  Verdicts: ``advance``, ``reset``, ``wrong_value``,
    ``changed_coefficient``, ``outside_grid``.
    """
    profile = attenuation_profile(cells.withColumnRenamed("run_id", "grid_id"))
    profile = profile.select(F.col("grid_id").alias("run_id"), "row", "col", F.col("intensity").alias("_intensity"), "mu")
    last = cells.groupBy("run_id").agg(F.max("col").alias("_last"))
    is_mu = F.col("layer") == COEFFICIENT
    checked = updates.join(profile, ["run_id", "row", "col"], "left").join(last, "run_id", "left")
    checked = checked.withColumn("expected", F.when(is_mu, F.col("mu")).otherwise(F.col("_intensity")))
    close = F.abs(F.col("value") - F.col("expected")) <= tolerance * F.abs("expected")
    verdict = (
        F.when(F.col("expected").isNull() | ~F.col("layer").isin(INTENSITY, COEFFICIENT), "outside_grid")
        .when(close, "advance")
        .when(is_mu, "changed_coefficient")
        .when((F.col("value") == 0) & (F.col("col") < F.col("_last")), "reset")
        .otherwise("wrong_value")
    )
    return checked.select(*updates.columns, "expected", verdict.alias("verdict"), verdict.isin("advance", "reset").alias("ok"))
