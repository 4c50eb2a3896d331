"""Saving and loading models.

A saved bias model is one Parquet table per term and a JSON manifest with the mean, the fitting method, the genre
threshold and each term's keys and shrinkage. Each save creates a new version, so concurrent readers of the previous
version are not affected.
"""

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from halfstar.errors import MissingOutputError
from halfstar.models.bias_model import BiasModel, FitMethod, column_types, table_schema
from halfstar.models.factors import FactorModel
from halfstar.models.intervals import IntervalModel
from halfstar.models.terms import Term
from halfstar.session import run_concurrently
from halfstar.sources.folders import Folder, Location, VersionedFolder
from halfstar.sources.tables import StoredTable


def save_model(
    spark: SparkSession, model: BiasModel, path: Location, label: Any = None
) -> None:
    """Save a model as a new version. ``label`` is any JSON-serializable metadata to store with it."""
    folder = VersionedFolder(spark, path)
    version = folder.next_version()
    parts = run_concurrently(
        spark,
        lambda term: _write_part(folder, version, term, model.tables[term]),
        model.tables,
    )
    terms = {
        term.name: {
            "keys": term.keys,
            "shrinkage": model.shrinkage[term],
            "parts": part,
        }
        for term, part in zip(model.tables, parts, strict=True)
    }
    manifest = {
        "mean": model.mean,
        "n_train": model.n_train,
        "min_genre_count": model.min_genre_count,
        "terms": terms,
    }
    folder.commit(
        version,
        manifest | {"method": model.method, "definitions": model.definitions},
        label,
    )


def load_model(spark: SparkSession, path: Location) -> BiasModel:
    """Load the latest version of a model. Raises ``MissingOutputError`` if it or any of its files is missing."""
    folder = VersionedFolder(spark, path)
    manifest = _read_validated_manifest(folder)
    term_entries = {
        Term(name, tuple(entry["keys"])): entry
        for name, entry in manifest["terms"].items()
    }
    return BiasModel(
        mean=manifest["mean"],
        n_train=manifest["n_train"],
        min_genre_count=manifest["min_genre_count"],
        shrinkage={term: entry["shrinkage"] for term, entry in term_entries.items()},
        tables={
            term: _read_parts(folder, term, entry["parts"])
            for term, entry in term_entries.items()
        },
        method=FitMethod(manifest.get("method", FitMethod.ONE_PASS)),
        definitions=manifest.get("definitions", ()),
    )


def extend_model(
    spark: SparkSession, path: Location, term: Term, new_rows: DataFrame
) -> DataFrame:
    """Append rows for new keys to a saved term table without rewriting it. Returns the new rows, read from storage."""
    folder = VersionedFolder(spark, path)
    manifest = _read_validated_manifest(folder)
    version = folder.next_version()
    part = _write_part(folder, version, term, new_rows)
    manifest["terms"][term.name]["parts"] |= part
    folder.commit(version, manifest, manifest["label"])
    return _read_parts(folder, term, part)


def link_model(spark: SparkSession, parent: Location, name: str, alias: str) -> None:
    """Point ``alias`` at the current version of the model ``name``. Both are folders under ``parent``.

    Only a manifest is written, so the switch is atomic, and later versions of ``name`` do not affect the alias.
    """
    manifest = _read_validated_manifest(
        VersionedFolder(spark, Folder(spark, parent) / name)
    )
    for entry in manifest["terms"].values():
        entry["parts"] = {
            f"../{name}/{part}": size for part, size in entry["parts"].items()
        }
    folder = VersionedFolder(spark, Folder(spark, parent) / alias)
    folder.commit(folder.next_version(), manifest | {"source": name}, manifest["label"])


def save_intervals(spark: SparkSession, model: IntervalModel, path: Location) -> None:
    """Save the bias model with the margins and coverages in its manifest, so that they are committed together."""
    save_model(
        spark,
        model.model,
        path,
        {"margins": model.margins, "coverages": model.coverages},
    )


def load_intervals(spark: SparkSession, path: Location) -> IntervalModel:
    model = load_model(spark, path)
    label = VersionedFolder(spark, path).label()
    if not isinstance(label, dict) or "margins" not in label:
        raise MissingOutputError(f"the model at {path} was saved without intervals")
    return IntervalModel(model, label["margins"], label["coverages"])


def save_factors(spark: SparkSession, model: FactorModel, path: Location) -> None:
    """Save ``biases``, ``user_vectors`` and ``item_vectors`` with a shared label that identifies the fit."""
    folder = Folder(spark, path)
    label = {"fit": uuid.uuid4().hex, "rank": model.rank}
    StoredTable(spark, folder / "user_vectors").replace(model.users, label=label)
    StoredTable(spark, folder / "item_vectors").replace(model.items, label=label)
    save_model(spark, model.base, folder / "biases", label)


def load_factors(spark: SparkSession, path: Location) -> FactorModel:
    """Load a factor model. A partial save is rejected, because vectors from different fits are incompatible."""
    folder = Folder(spark, path)
    base = load_model(spark, folder / "biases")
    label = VersionedFolder(spark, folder / "biases").label()
    users = StoredTable(spark, folder / "user_vectors")
    items = StoredTable(spark, folder / "item_vectors")
    if not label or users.label() != label or items.label() != label:
        raise MissingOutputError(
            f"the vectors at {folder} are not those that were saved with its biases"
        )
    return FactorModel(base, label["rank"], users.read(), items.read())


def _write_part(
    folder: VersionedFolder, version: str, term: Term, rows: DataFrame
) -> dict[str, int]:
    """Write a term's rows as Parquet. Returns ``{relative path: size}``; the size is used to detect missing files."""
    part = f"{version}/{term.name}"
    typed = rows.selectExpr(
        *[
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in column_types(term).items()
        ]
    )
    typed.write.parquet(str(folder / part))
    return {part: (folder / part).size()}


def _read_parts(
    folder: VersionedFolder, term: Term, parts: dict[str, int]
) -> DataFrame:
    return folder.spark.read.schema(table_schema(term)).parquet(
        *[str(folder / part) for part in parts]
    )


def _read_validated_manifest(folder: VersionedFolder) -> dict:
    manifest = folder.manifest()
    if manifest is None or "terms" not in manifest:
        raise MissingOutputError(f"no complete model at {folder}")
    for entry in manifest["terms"].values():
        for part, size in entry["parts"].items():
            if (folder / part).size() != size:
                raise MissingOutputError(
                    f"the model at {folder} is incomplete: {part} is not as it was written"
                )
    return manifest
