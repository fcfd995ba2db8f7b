"""Pipeline stages that build the model training inputs from the price archive."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.features import samples, splits
from cropledger.features.encodings import commodity_codes
from cropledger.features.matrices import with_date_features
from cropledger.history import monthly
from cropledger.history.jobs import save_panel
from cropledger.profiling.outliers import drop_outliers
from cropledger.sources.scratch import materialize
from cropledger.sources.store import Store
from cropledger.sources.tables import ARCHIVE_TABLE

# Maps each stage to its input table, in execution order.
STAGE_INPUTS = {
    "model_ready_prices": ARCHIVE_TABLE,
    "featured_prices": "model_ready_prices",
    "split_sizes": "featured_prices",
    "category_ids": "featured_prices",
    "samples": "featured_prices",
    "commodity_codes": "featured_prices",
    "historical_features": "featured_prices",
}


@dataclass(frozen=True)
class ModelInputPipeline:
    """Pipeline that builds the model inputs.

    Each stage takes persisted price records, writes to ``store`` and returns the written table.
    """

    store: Store
    last_training_year: int
    seed: int

    def stage(self, name: str) -> Callable[[DataFrame], DataFrame]:
        """Return the method that implements the named stage in ``STAGE_INPUTS``."""
        return getattr(self, name)

    def model_ready_prices(self, prices_df: DataFrame) -> DataFrame:
        return self._keep("model_ready_prices", drop_outliers(prices_df), prices_df)

    def featured_prices(self, prices_df: DataFrame) -> DataFrame:
        return self._keep("featured_prices", with_date_features(prices_df), prices_df)

    def split_sizes(self, prices_df: DataFrame) -> DataFrame:
        sizes_df = splits.split_sizes(prices_df, self.last_training_year)
        written_df = self.store.replace("split_sizes", sizes_df)
        self.store.report(
            "split_sizes", {row.split: row.records for row in written_df.collect()}
        )
        return written_df

    def category_ids(self, prices_df: DataFrame) -> DataFrame:
        dictionary = samples.fit_dictionary(prices_df, self.last_training_year)
        return samples.save_dictionary(dictionary, self.store).table

    def samples(self, prices_df: DataFrame) -> DataFrame:
        return samples.save_samples(
            prices_df, self.store, self.last_training_year, self.seed, as_csv=True
        )

    def commodity_codes(self, prices_df: DataFrame) -> DataFrame:
        return self.store.replace("commodity_codes", commodity_codes(prices_df))

    def historical_features(self, prices_df: DataFrame) -> DataFrame:
        """Build, encode and save the historical feature panel.

        The panel is keyed by name, so markets missing from the dictionary remain distinct.
        """
        encoded_df = samples.load_dictionary(self.store).encode(
            materialize(monthly.build_feature_panel(prices_df)),
            {"state": "state_id", "market": "market_id"},
            identity=[*monthly.PANEL_KEYS, "year", "month"],
        )
        state_id = F.when(F.isnotnull("state"), F.col("state_id")).alias("state_id")
        keys = (*monthly.PANEL_KEYS, "year", "month", state_id, "market_id")
        return save_panel(
            encoded_df.select(*keys, *monthly.HISTORY_FEATURES), self.store
        )

    def _keep(self, name: str, output_df: DataFrame, input_df: DataFrame) -> DataFrame:
        written_df = self.store.replace(name, output_df)
        self.store.report_removed(name, input_df.count())
        return written_df
