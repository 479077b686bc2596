"""Access to the source tables in a data directory and the main pipeline stages derived from them."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from keelson.alerts.readings import AlertPolicy
from keelson.cleaning.daily import CLEAN_DAILY, CORE_COLUMNS, build_clean_daily
from keelson.cleaning.features import SteadyStateLimits
from keelson.cleaning.reports import parse_reports
from keelson.maintenance.events import align_events
from keelson.model.training import materialize_training_rows
from keelson.model.validation import holdout_events
from keelson.overview.advice import assess_cards
from keelson.overview.cards import fallback_cards, build_modelled_cards
from keelson.scratch import materialize
from keelson.session import tune_for_wide_rows
from keelson.sources.store import Store
from keelson.sources.tables import read_table, get_table_size_bytes
from keelson.speed_loss.clean_hull import CURVE_INPUT_COLUMNS
from keelson.speed_loss.series import SERIES_COLUMNS, compute_daily_speed_loss
from keelson.speed_loss.state import compute_ship_states
from keelson.thresholds import read_thresholds

# Shuffled reports take more than twice their Parquet size, so large inputs are cleaned in batches. Each batch scans
# all files, and beyond three batches the materialized rows would be larger than the shuffle anyway.
_REPORT_BYTES_PER_PART, _MAX_PARTS = 128 << 20, 3


class Fleet:
    """A fleet's tables and pipeline stages. Stages are lazy DataFrames; `stored_` ones are materialized on first use."""

    def __init__(
        self, spark: SparkSession, data_dir: str, optional_tables: Collection[str] = ()
    ):
        self.spark = tune_for_wide_rows(spark)
        self.data_dir = data_dir
        self.optional_tables = optional_tables

    def table(self, name: str) -> DataFrame:
        """Read a raw table, returning an empty DataFrame if it is optional and missing."""
        return read_table(
            self.spark, self.data_dir, name, optional=name in self.optional_tables
        )

    @cached_property
    def steady(self) -> SteadyStateLimits:
        """The fleet's limits for classifying a day as steady-state."""
        return read_thresholds(self.spark, self.data_dir).steady

    @cached_property
    def policy(self) -> AlertPolicy:
        """The fleet's alert policy."""
        return read_thresholds(self.spark, self.data_dir).alerts

    @cached_property
    def ships(self) -> DataFrame:
        """The ship register table."""
        return self.table("ships")

    @cached_property
    def events(self) -> DataFrame:
        """Maintenance events aligned to the day index."""
        return align_events(self.table("maintenance_events"))

    @property
    def cleaning_inputs(self) -> dict:
        """The keyword arguments that every cleaning job takes in addition to the reports."""
        return {"events": self.events, "ships": self.ships, "steady": self.steady}

    @cached_property
    def n_reports(self) -> int:
        """The raw report count, available from Parquet metadata without scanning the data."""
        return self.table("noon_reports").count()

    @cached_property
    def parsed(self) -> DataFrame:
        """Reports deduplicated by ship and day and parsed into numeric columns."""
        return parse_reports(self.table("noon_reports"))

    @cached_property
    def clean(self) -> DataFrame:
        """The clean daily table."""
        return build_clean_daily(
            self.table("noon_reports"), n_reports=self.n_reports, **self.cleaning_inputs
        )

    def clean_for(self, *columns: str) -> DataFrame:
        """Build the clean daily table with a plan optimised for callers that depend only on the given input columns."""
        return build_clean_daily(
            self.table("noon_reports"),
            needed=columns,
            n_reports=self.n_reports,
            **self.cleaning_inputs
        )

    @cached_property
    def clean_core(self) -> DataFrame:
        """The clean daily table for queries that need only fuel, speed and load."""
        return self.clean_for(*CORE_COLUMNS)

    @cached_property
    def clean_for_curves(self) -> DataFrame:
        """The clean daily table for fitting the clean-hull curves."""
        return self.clean_for(*CORE_COLUMNS, *CURVE_INPUT_COLUMNS)

    @cached_property
    def series(self) -> DataFrame:
        """The speed-loss series for steady-state days, including all intermediate columns."""
        return compute_daily_speed_loss(self.clean_for_curves)

    @cached_property
    def stored_series(self) -> DataFrame:
        """The main columns of `series`, materialized for reuse."""
        return materialize(self.series.select(*SERIES_COLUMNS))

    @cached_property
    def stored_training(self) -> DataFrame:
        """The materialized training rows for the fuel model. Large fleets are processed in batches of ships."""
        n_batches = min(
            1
            + get_table_size_bytes(self.spark, self.data_dir, "noon_reports")
            // _REPORT_BYTES_PER_PART,
            _MAX_PARTS,
        )
        if n_batches == 1:
            return materialize_training_rows(self.clean)
        reports = self.table("noon_reports")
        clean_daily = build_clean_daily(
            reports,
            n_reports=self.n_reports,
            read_in_parts=True,
            **self.cleaning_inputs
        )
        return materialize_training_rows(clean_daily, n_batches)

    @cached_property
    def holdout_events(self) -> DataFrame:
        """The maintenance events that start the fuel model's holdout periods."""
        return holdout_events(self.events, self.ships)

    def save_clean(self, store: Store) -> DataFrame:
        """Overwrite the clean daily table in the store and read it back."""
        with store.commit() as commit:
            commit.replace(CLEAN_DAILY, self.clean)
        return store.read(CLEAN_DAILY)

    def cards(self, series: DataFrame | None = None) -> DataFrame:
        """Build overview cards from the modelled series, or fallback cards if no ship has enough modelled points."""
        cards = build_modelled_cards(
            self.series if series is None else series, self.events, self.ships
        )
        return self.fallback_cards() if cards.isEmpty() else cards

    def fallback_cards(self) -> DataFrame:
        """Build overview cards from the fallback sources instead of the modelled series."""
        return fallback_cards(
            self.clean_core, self.table("loss_readings"), self.events, self.ships
        )

    def assessed_cards(self) -> DataFrame:
        """Return the cards joined with each ship's loss attribution and dry-dock recommendation."""
        return assess_cards(
            self.cards(self.stored_series), compute_ship_states(self.stored_series)
        )
