"""Matrix factorisation model that scores a user-song pair as the dot product of their factor vectors."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tastemill.errors import MissingInputError
from tastemill.functions.vectors import dot, zeros
from tastemill.operators.joins import lookup, prune_dimension
from tastemill.sources.filesystem import Folder, required_input
from tastemill.sources.store import VersionedStore, Version, publish
from tastemill.sources.tables import SCHEMAS

# Subdirectories where MLlib's RDD and DataFrame APIs save user and item factors.
_RDD_API_FOLDERS = ("data/user", "data/product")
_DATAFRAME_API_FOLDERS = ("userFactors", "itemFactors")


@dataclass(frozen=True)
class ALSParams:
    """ALS hyperparameters: rank, L2 regularisation, iterations, and confidence added per unit of interaction strength."""

    factor_rank: int = 10
    reg: float = 0.1
    rounds: int = 10
    alpha: float = 0.01

    def __post_init__(self) -> None:
        if self.factor_rank < 1 or self.rounds < 1 or self.reg < 0 or self.alpha < 0:
            raise ValueError(
                f"rank and rounds must be positive, and reg and alpha not negative: {self}"
            )


@dataclass(frozen=True)
class FactorModel:
    """Latent factors: ``users`` and ``songs`` each hold an index and a ``features`` vector of length ``rank``."""

    users: DataFrame
    songs: DataFrame
    rank: int
    setting: ALSParams | None = None

    def score(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Add each pair's ``score``. Pairs with missing factors are dropped, or scored null if ``how`` is ``left``."""
        return self.beside(pairs, how).select(
            *pairs.columns, dot("_user", "_song", self.rank).alias("score")
        )

    def beside(
        self, pairs: DataFrame, how: str = "inner", hot_key_cache: dict | None = None
    ) -> DataFrame:
        """Join each pair's factors as ``_user`` and ``_song``, passing ``how`` and ``hot_key_cache`` to :func:`lookup`."""
        users = self.users.withColumnRenamed("features", "_user")
        return lookup(
            pairs,
            how,
            hot_key_cache,
            user_idx=users,
            song_idx=self.songs.withColumnRenamed("features", "_song"),
        )

    def narrowed_to(self, pairs: DataFrame) -> FactorModel:
        """Prune the factors to the users and songs in ``pairs``. Unreferenced factors may remain."""
        users = prune_dimension(self.users, pairs, "user_idx")
        songs = prune_dimension(self.songs, pairs, "song_idx")
        return replace(self, users=users, songs=songs)

    def write(self, version: Version) -> FactorModel:
        """Write the factors and hyperparameters to ``version`` and return the model read back from it."""
        version.write_all(user_factors=self.users, song_factors=self.songs)
        version.write_note(
            "model",
            {"rank": self.rank, "setting": self.setting and asdict(self.setting)},
        )
        return self.read(version)

    @classmethod
    def read(cls, version: Version) -> FactorModel:
        """Read a model written by :meth:`write`."""
        metadata = version.read_note("model")
        users, songs = (
            version.read(table, SCHEMAS[table])
            for table in ("user_factors", "song_factors")
        )
        return cls(
            users,
            songs,
            metadata["rank"],
            metadata["setting"] and ALSParams(**metadata["setting"]),
        )

    def save(self, path: str, mode: str = "error") -> None:
        """Publish the model at ``path``."""
        with publish(self.users.sparkSession, path, mode) as version:
            self.write(version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load the latest model published at ``path``, falling back to MLlib's native formats."""
        store = VersionedStore(spark, path)
        if store.versions:
            return cls.read(store.latest())
        entries = Folder(spark, path).names()
        if "metadata" not in entries:
            raise MissingInputError(
                f"there is no saved model at {path}; train one first"
            )

        def read_factors(folder: str, idx_col: str) -> DataFrame:
            with required_input(f"{path}/{folder}"):
                factors = spark.read.parquet(f"{path}/{folder}")
            return factors.select(
                col("id").cast("bigint").alias(idx_col),
                col("features").cast("array<double>"),
            )

        (rank,) = spark.read.schema("rank int").json(f"{path}/metadata").first()
        user_folder, song_folder = (
            _RDD_API_FOLDERS if "data" in entries else _DATAFRAME_API_FOLDERS
        )
        return cls(
            read_factors(user_folder, "user_idx"),
            read_factors(song_folder, "song_idx"),
            rank,
        )


def fill_missing_factors(ids: DataFrame, factors: DataFrame, rank: int) -> DataFrame:
    """Join ``factors`` to ``ids``, a single-column table of distinct ids, filling missing vectors with zeros."""
    # Both sides have one row per id, so a broadcast would save little and collect all factors in one process.
    joined = ids.join(factors.hint("shuffle_merge"), ids.columns, "left")
    return joined.withColumn("features", coalesce("features", zeros(rank)))
