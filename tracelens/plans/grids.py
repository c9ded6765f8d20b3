"""Grid jobs: building radiography grids, their readings, state files and log replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.operators import grid
from tracelens.plans import logs as log_jobs
from tracelens.plans.common import runs, stored
from tracelens.session import checkpoint_table, work_dir
from tracelens.sinks import write_text_files
from tracelens.sources import logs
from tracelens.sources.tables import read_table

GRID = "grid"


def _grid_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("grid_specs", "obstacles", "materials")]


def build_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every specified grid, dense: intensity layer and coefficient layer for every cell; stored by grid."""
    return stored(spark, _built(spark, data_dir), "grids", key="grid_id", error_col=None)


def _built(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.build_grid(*_grid_inputs(spark, data_dir))


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.dense_cells(*_grid_inputs(spark, data_dir))


def attenuation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intensity left at every cell of every built grid."""
    return grid.attenuation_profile(_cells(spark, data_dir))


def radiography_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector reading of every row of every built grid; stored by grid."""
    return stored(spark, grid.radiography_scan(_cells(spark, data_dir)), "readings", key="grid_id", error_col=None)


def detector_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector readings of every built grid row if the last column attenuates or copies its neighbour."""
    return grid.detector_rule_comparison(_cells(spark, data_dir))


def stack_slices(spark: SparkSession, data_dir: str, n_rows: int = 10) -> DataFrame:
    """Readings of all grids with ``n_rows`` rows stacked as slices in ``grid_id`` order."""
    specs = read_table(spark, data_dir, "grid_specs")
    layout = grid.ordered_layout(specs.where(F.col("n_rows") == n_rows))
    return grid.stack_slices(grid.radiography_scan(_cells(spark, data_dir)), specs, layout)


def write_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every built grid as numbered state-file lines, written to a file ``<grid_id>/state.val`` each."""
    lines = checkpoint_table(spark, grid.grid_state_lines(_built(spark, data_dir)), "grid-lines")
    file = F.concat(F.lit("/"), F.col("grid_id"), F.lit("/state.val"))
    write_text_files(lines.select(file.alias("path"), "line_no", "line"), work_dir(spark, "grid-files"))
    return lines


def read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded grid states as cell values, the latest line per cell winning.

    The parsed lines are stored by grid, those that are no cells in partitions of their own.
    """
    return grid.read_grid(stored(spark, grid.parse_grid_lines(read_table(spark, data_dir, "val_lines")), "grid-cells", key="grid_id"))


def obstacle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Obstacle rows that cannot be used, or that repeat, one row per problem."""
    return grid.obstacle_audit(
        read_table(spark, data_dir, "obstacles"),
        read_table(spark, data_dir, "grid_specs"),
        read_table(spark, data_dir, "materials"),
    )


def _grid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    grid_runs = runs(spark, data_dir).where(F.col("kind") == GRID).select("run_id")
    return log_jobs._valid(spark, data_dir).join(grid_runs, "run_id", "left_semi")


def cell_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell output messages of grid runs as changes (time, row, col, layer, value)."""
    return grid.cell_updates(_grid_messages(spark, data_dir))


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame times of each grid run."""
    return grid.ticks(_grid_messages(spark, data_dir))


def final_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cell outputs of each grid run at its last tick."""
    messages = _grid_messages(spark, data_dir)
    return grid.final_frame(grid.cell_updates(messages), grid.ticks(messages))


def cell_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid run and cell: number of changes, first and last time, last value."""
    return grid.cell_change_counts(cell_updates(spark, data_dir))


def initial_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The starting grid of every grid run: built from its spec, else its recorded state file."""
    grid_runs = runs(spark, data_dir).where(F.col("kind") == GRID).select("run_id", "grid_id")
    specs = read_table(spark, data_dir, "grid_specs").select("grid_id")
    built = _built(spark, data_dir)
    recorded = grid.read_grid(grid.parse_grid_lines(read_table(spark, data_dir, "val_lines"))).join(specs, "grid_id", "left_anti").drop("line_no")
    return grid_runs.join(built.unionByName(recorded), "grid_id").select(
        "run_id", "row", "col", "layer", "value"
    )


def _replay_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Messages of grid runs and their starting grids, stored since replays read them in several branches."""
    columns = ["run_id", "path", "line_no", "message_type", "time_us", "model_origin", "value"]
    messages = checkpoint_table(spark, _grid_messages(spark, data_dir).select(*columns), "grid-messages")
    return messages, checkpoint_table(spark, initial_grids(spark, data_dir), "grid-initial")


def grid_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid run's full grid at every frame, replayed from its cell changes."""
    messages, initial = _replay_inputs(spark, data_dir)
    tick_times = checkpoint_table(spark, grid.ticks(messages), "grid-ticks")
    updates = checkpoint_table(spark, grid.cell_updates(messages), "grid-updates")
    return grid.grid_frames(initial, updates, tick_times)


def grid_interval_frames(spark: SparkSession, data_dir: str, interval_s: float = 5.0) -> DataFrame:
    """Every grid run as film frames at a fixed interval, one line of cell values per grid row."""
    messages, initial = _replay_inputs(spark, data_dir)
    updates = checkpoint_table(spark, grid.cell_updates(messages), "grid-updates")
    return grid.interval_frames(initial, updates, round(interval_s * 1_000_000))


def simulated_last_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector readings that simulations of the specified grids logged, next to those computed for the grids."""
    grid_runs = runs(spark, data_dir).where(F.col("kind") == GRID)
    readings = grid.radiography_scan(_cells(spark, data_dir))
    return grid.logged_detector(readings, cell_updates(spark, data_dir), grid_runs, read_table(spark, data_dir, "grid_specs"))


def grid_log_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged cell change of a grid run whose grid is specified, checked against what the ray can do."""
    grid_runs = runs(spark, data_dir).where(F.col("kind") == GRID).select("run_id", "grid_id")
    cells = grid_runs.join(_cells(spark, data_dir), "grid_id").drop("grid_id")
    specified = grid_runs.join(read_table(spark, data_dir, "grid_specs"), "grid_id", "left_semi")
    return grid.check_cell_rules(cell_updates(spark, data_dir).join(specified, "run_id", "left_semi"), cells)


def detector_log_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector readings that small test runs logged, next to what their starting grids call for."""
    lines = read_table(spark, data_dir, "test_run_lines")
    state = grid.parse_grid_lines(lines.where(F.col("path").rlike("^/data/grids/[^/]+/state[.]val$")))
    cells = grid.read_grid(state).withColumnRenamed("grid_id", "run_id")
    panel = lines.where(F.col("path").rlike("^/data/sims/[^/]+/logs/panel[.]log$"))
    messages = logs.valid_messages(logs.type_messages(logs.split_all_log_lines(panel)))
    return grid.compare_logged_readings(cells, grid.cell_updates(messages))
