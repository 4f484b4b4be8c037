"""Cleaning landed film records into the typed catalogue.

Each step takes and returns a DataFrame and skips columns that are absent,
so it can run on partial records.  ``clean_catalog`` composes them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.functions import columns as C
from cinestat.schema import (
    CLEAN_COLUMNS,
    DIRECTOR_JOB,
    NAME_SEPARATOR,
    NAMED_LIST_FIELDS,
    NUMERIC_FIELDS,
    PLACEHOLDER_FIELDS,
    PLACEHOLDER_TEXTS,
    RELEASED,
    UNUSED_FIELDS,
    ZERO_MEANS_UNKNOWN,
)


def newest_first() -> tuple[Column, ...]:
    """Newest fetch first: the version of a film that cleaning keeps."""
    return (F.col("fetched_at").desc_nulls_last(),)


def _present(df: DataFrame, cols: Iterable[str]) -> list[str]:
    have = set(df.columns)
    return [c for c in cols if c in have]


def _nested(df: DataFrame, path: str) -> bool:
    """Whether the dotted ``path`` resolves on ``df``."""
    return _has_path(df.schema, path)


def drop_unused(df: DataFrame, cols: Sequence[str] = UNUSED_FIELDS) -> DataFrame:
    """Remove fields the catalogue never uses; absent ones are ignored."""
    return df.drop(*cols)


def join_names(df: DataFrame, cols: Sequence[str] = NAMED_LIST_FIELDS, sep: str = NAME_SEPARATOR) -> DataFrame:
    """Replace each list of named entries by its names joined with ``sep``."""
    return df.withColumns({c: F.expr(C.joined_names(c, sep)) for c in _present(df, cols)})


def struct_name(df: DataFrame, col: str = "belongs_to_collection") -> DataFrame:
    """Replace a struct column by its ``name`` field; null stays null."""
    if col not in df.columns:
        return df
    return df.withColumn(col, F.col(col).getField("name"))


def parse_dates(df: DataFrame, cols: Sequence[str] = ("release_date",)) -> DataFrame:
    """Date text to dates; blank, impossible or other text gives null."""
    return df.withColumns({c: F.expr(C.release_date(c)) for c in _present(df, cols)})


def cast_numeric(df: DataFrame, cols: Sequence[str] = NUMERIC_FIELDS, key: str = "id") -> DataFrame:
    """Numeric fields to double; ``key`` stays a 64-bit integer.

    Values that cannot be cast become null instead of failing.
    """
    changes = {c: F.expr(C.as_double(c)) for c in _present(df, cols)}
    if key in df.columns:
        changes[key] = F.expr(C.as_bigint(key))
    return df.withColumns(changes)


def zero_to_null(df: DataFrame, cols: Sequence[str] = ZERO_MEANS_UNKNOWN) -> DataFrame:
    """Zero means unknown in these columns; negatives are kept."""
    return df.withColumns({c: F.expr(C.zero_as_null(C.ident(c))) for c in _present(df, cols)})


def mask_unrated(df: DataFrame, score: str = "vote_average", count: str = "vote_count") -> DataFrame:
    """Null the score of films with zero votes; an unknown count keeps it."""
    if score not in df.columns or count not in df.columns:
        return df
    return df.withColumn(score, F.expr(C.rating_if_voted(C.ident(score), C.ident(count))))


def to_millions(df: DataFrame, cols: Sequence[str] = ("budget", "revenue")) -> DataFrame:
    """Add ``<col>_musd``: dollars over one million, unrounded."""
    return df.withColumns({f"{c}_musd": F.expr(C.millions(C.ident(c))) for c in _present(df, cols)})


def null_placeholders(
    df: DataFrame, cols: Sequence[str] = PLACEHOLDER_FIELDS, tokens: Sequence[str] = PLACEHOLDER_TEXTS
) -> DataFrame:
    """Null texts that are exactly one of ``tokens`` (case and blanks matter)."""
    return df.withColumns({c: F.expr(C.null_if_placeholder(c, tokens)) for c in _present(df, cols)})


def dedupe(df: DataFrame, keys: Sequence[str] = ("id",), order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per key, the first by ``order_by`` (default: newest fetch);
    null keys form one group.

    ``row_number() == 1`` plans a window group limit on both sides of the
    shuffle, so each map task forwards only its own first row per key and a
    key holding a large share of the rows is cut down before it is shuffled.
    """
    window = Window.partitionBy(*keys).orderBy(*(order_by or newest_first()))
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def require_fields(df: DataFrame, cols: Sequence[str] = ("id", "title")) -> DataFrame:
    """Drop rows where any of ``cols`` is null; '' stays."""
    return df.dropna(subset=_present(df, cols))


def keep_status(df: DataFrame, value: str = RELEASED, col: str = "status") -> DataFrame:
    """Keep rows whose ``col`` is exactly ``value``, then drop ``col``."""
    if col not in df.columns:
        return df
    return df.where(F.col(col) == F.lit(value)).drop(col)


def cast_members(df: DataFrame) -> DataFrame:
    """``cast``: cast names in billing order; ``cast_size``: their number."""
    if not _nested(df, "credits.cast"):
        return df
    names = C.member_names("credits.cast")
    return df.withColumns({"cast": F.expr(names), "cast_size": F.expr(f"array_size({names})")})


def first_crew(df: DataFrame, job: str = DIRECTOR_JOB, name: str = "director") -> DataFrame:
    """``director``: the first crew entry whose job is exactly ``job``."""
    if not _nested(df, "credits.crew"):
        return df
    return df.withColumn(name, F.expr(C.first_name_with_job("credits.crew", job)))


def crew_size(df: DataFrame) -> DataFrame:
    """``crew_size``: number of crew entries, not of distinct people.

    Counted on the entries' ``job`` leaf, which has one element per entry,
    so Parquet reads that leaf instead of every crew field.
    """
    if not _nested(df, "credits.crew"):
        return df
    return df.withColumn("crew_size", F.expr(C.entry_count("credits.crew")))


def select_existing(df: DataFrame, cols: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """The columns of ``cols`` that exist, in that order; all else dropped."""
    return df.select(*_present(df, cols))


def _has_path(schema, path: str) -> bool:
    """Whether the dotted ``path`` resolves in ``schema``."""
    dtype = schema
    for part in path.split("."):
        names = getattr(dtype, "fieldNames", lambda: [])()
        if part not in names:
            return False
        dtype = dtype[part].dataType
    return True


def clean_expressions(schema) -> dict[str, str]:
    """The clean columns that ``schema`` allows, as SQL expressions over raw
    columns: every row-local step above, composed in their order."""
    have = set(schema.fieldNames())
    exprs: dict[str, str] = {}
    if "id" in have:
        exprs["id"] = C.as_bigint("id")
    if "title" in have:
        exprs["title"] = C.ident("title")
    for c in PLACEHOLDER_FIELDS:
        if c in have:
            exprs[c] = C.null_if_placeholder(c, PLACEHOLDER_TEXTS)
    if "release_date" in have:
        exprs["release_date"] = C.release_date("release_date")
    for c in NAMED_LIST_FIELDS:
        if c in have:
            exprs[c] = C.joined_names(c)
    if "belongs_to_collection" in have:
        exprs["belongs_to_collection"] = "belongs_to_collection.name"
    if "original_language" in have:
        exprs["original_language"] = C.ident("original_language")
    # Zero is tested on the raw value, before the cast: the result is the
    # same, and a null-if around a cast would stop Parquet from pruning the
    # nested fields of the whole scan.
    for c in ("budget", "revenue"):
        if c in have:
            exprs[f"{c}_musd"] = C.millions(C.double_of(C.zero_as_null(C.ident(c))))
    if "runtime" in have:
        exprs["runtime"] = C.double_of(C.zero_as_null(C.ident("runtime")))
    for c in ("popularity", "vote_count"):
        if c in have:
            exprs[c] = C.as_double(c)
    if "vote_average" in have:
        rating = C.as_double("vote_average")
        exprs["vote_average"] = C.rating_if_voted(rating, C.as_double("vote_count")) if "vote_count" in have else rating
    if _has_path(schema, "credits.cast"):
        exprs["cast"] = C.member_names("credits.cast")
        exprs["cast_size"] = f"array_size({C.member_names('credits.cast')})"
    if _has_path(schema, "credits.crew"):
        exprs["director"] = C.first_name_with_job("credits.crew", DIRECTOR_JOB)
        exprs["crew_size"] = C.entry_count("credits.crew")
    return {c: exprs[c] for c in CLEAN_COLUMNS if c in exprs}


def row_local_clean(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every cleaning step that looks at one row only, in one projection.

    Besides the clean columns it keeps ``fetched_at`` and ``status`` for the
    steps that compare or filter rows, and the ``keep`` columns.  These
    steps never raise, so running them before de-duplication changes no
    result, and it shuffles compact text instead of nested credits.  The
    projection is built from one look at the schema, which keeps planning
    cheap on the driver.
    """
    schema = raw.schema
    have = set(schema.fieldNames())
    extra = [C.ident(c) for c in ("fetched_at", "status", *keep) if c in have]
    return raw.selectExpr(*[f"{e} AS {C.ident(c)}" for c, e in clean_expressions(schema).items()], *extra)


def clean_catalog(raw: DataFrame, order_by: Sequence[Column] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Landed records to one typed row per released, titled film.

    Per id the newest fetch is kept, before any validity filter, so a newer
    unreleased or untitled version displaces an older good one.  Then rows
    without id or title and rows not exactly 'Released' are dropped.  Rows
    with a null id can never survive, so they are dropped before the shuffle.
    Empty input gives no rows with the same columns, without running a job.
    ``keep`` names raw columns to carry through after the clean columns.
    """
    df = row_local_clean(raw, keep=keep)
    cols = df.columns
    if "id" in cols:
        df = df.where(F.col("id").isNotNull())
    if "fetched_at" not in cols:
        # Without fetch times the survivor is fixed by a hash of the row.
        order_by = (F.xxhash64(*[F.col(c) for c in cols]),)
    df = dedupe(df, ("id",), order_by)
    required = [c for c in ("id", "title") if c in cols]
    if required:
        df = df.where(" AND ".join(f"{c} IS NOT NULL" for c in required))
    if "status" in cols:
        df = df.where(F.col("status") == F.lit(RELEASED))
    return df.select(*[c for c in CLEAN_COLUMNS if c in cols], *[c for c in keep if c in cols])
