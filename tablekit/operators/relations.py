"""Relations in a database: create, fill, swap and drop tables and views.

Parquet tables have no row-level writes, so every rebuild *publishes*: the new
rows go into a fresh table made with explicit DDL, the old relation is renamed
to a backup, the new one is renamed into place and the backup is dropped.  A
run that stops between those steps leaves a backup that the next run restores.
"""

from __future__ import annotations

import contextlib
import dataclasses
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekit.functions.scalar import constant
from tablekit.session import scoped_settings, shared_root, unique_suffix

STAGE_SUFFIX = "__stage"
BACKUP_SUFFIX = "__backup"
DEFAULT_BUCKETS = 64
#: Files that one task writes at a time where rows descend; each belongs to another partition of the table.
OPEN_FILES = 64
STAGING_LIFECYCLE_DAYS = 1
#: Properties under this prefix say what a run has done to a table's rows, so they don't outlive those rows.
PROGRESS = "tablekit."
#: Properties that keep what Spark's own table description can't: range clustering, and sort directions.
RANGE_CLUSTERED, SORTED = "range_clustered_by", "sorted_by"


class RunInterrupted(RuntimeError):
    """Raised at a requested stop point, as if the job had been killed there."""


class ContractViolation(ValueError):
    """A model does not match its declared columns, or breaks a not-null rule."""


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclasses.dataclass(frozen=True)
class PartitionColumn:
    name: str
    data_type: str = "string"
    comment: str | None = None


@dataclasses.dataclass(frozen=True)
class Layout:
    """How a table is laid out and described.

    ``partitioned_by`` columns go last; their type defaults to ``string``.
    Hash clustering (``clustered_by``) wins over range clustering; the bucket
    count applies only to hash clustering, and ``sorted_by`` alone is ignored.
    A sort column may carry a direction (``"entry_ts desc"``); it ascends otherwise.
    ``files`` fixes the number of range-clustered files; by default adaptive
    execution sizes them from the shuffle settings.
    """

    partitioned_by: tuple[PartitionColumn, ...] = ()
    clustered_by: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    buckets: int | None = None
    range_clustered_by: tuple[str, ...] = ()
    files: int | None = None
    comment: str | None = None
    column_comments: Mapping[str, str] = dataclasses.field(default_factory=dict)
    properties: Mapping[str, str] = dataclasses.field(default_factory=dict)
    lifecycle: int | None = None

    @staticmethod
    def partitioned(*cols: str | PartitionColumn | Mapping, **kw) -> "Layout":
        parts = []
        for c in cols:
            if isinstance(c, PartitionColumn):
                parts.append(c)
            elif isinstance(c, Mapping):
                parts.append(PartitionColumn(c["col_name"], c.get("data_type") or "string", c.get("comment")))
            else:
                parts.append(PartitionColumn(c))
        return Layout(partitioned_by=tuple(parts), **kw)

    @property
    def partition_names(self) -> list[str]:
        return [p.name for p in self.partitioned_by]

    @property
    def arranged(self) -> bool:
        """Whether the layout says where rows go, rather than only describing them."""
        return bool(self.partitioned_by or self.clustered_by or self.range_clustered_by)

    @property
    def sort_keys(self) -> list[tuple[str, bool]]:
        """Sort columns, each with whether it descends."""
        keys = []
        for text in self.sorted_by:
            name, _, direction = text.strip().rpartition(" ")
            if name and direction.lower() in ("asc", "desc"):
                keys.append((name.strip(), direction.lower() == "desc"))
            else:
                keys.append((text.strip(), False))
        return keys

    @property
    def sort_order(self) -> list[Column]:
        return [F.desc(name) if descending else F.asc(name) for name, descending in self.sort_keys]

    def with_(self, **kw) -> "Layout":
        return dataclasses.replace(self, **kw)


NO_LAYOUT = Layout()


class Workspace:
    """A database with its own location below the shared scratch root."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location

    @classmethod
    def open(cls, spark: SparkSession, database: str, location: str | None = None) -> "Workspace":
        loc = f" LOCATION {_sql_str(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}{loc}")
        return cls(spark, database, location)

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "tk", root: str | None = None) -> "Workspace":
        """A new, uniquely named database under ``root`` (default: ``spark.checkpoint.dir``)."""
        name = f"{prefix}_{unique_suffix()}"
        base = root or shared_root(spark)
        return cls.open(spark, name, f"{base}/tablekit/{name}" if base else None)

    def path(self, *parts: str) -> str:
        """A folder below the workspace location, for stream sinks, checkpoints and landing files."""
        if not self.location:
            rows = self.spark.sql(f"DESCRIBE DATABASE {_q(self.database)}").collect()
            self.location = next(r[1] for r in rows if r[0] == "Location")
        return "/".join([self.location.rstrip("/"), *parts])

    # names and kinds -------------------------------------------------
    def qualify(self, name: str) -> str:
        return f"{_q(self.database)}.{_q(name)}"

    def kind(self, name: str) -> str | None:
        """``TABLE``, ``VIEW`` or None when nothing of that name exists."""
        if not self.spark.catalog.tableExists(f"{self.database}.{name}"):
            return None
        t = self.spark.catalog.getTable(f"{self.database}.{name}")
        return "VIEW" if t.tableType in ("VIEW", "TEMPORARY") else "TABLE"

    def exists(self, name: str) -> bool:
        return self.kind(name) is not None

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualify(name))

    def columns(self, name: str):
        return self.spark.catalog.listColumns(f"{self.database}.{name}")

    def partition_columns(self, name: str) -> list[str]:
        return [c.name for c in self.columns(name) if c.isPartition]

    def table_columns(self, name: str) -> list[str]:
        """Column names in storage order: data columns, then partition columns."""
        return [c.name for c in self.columns(name)]

    def properties(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualify(name)}").collect()
        return {r[0]: r[1] for r in rows}

    def set_property(self, name: str, key: str, value: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualify(name)} SET TBLPROPERTIES ({_sql_str(key)} = {_sql_str(value)})")

    def table_location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualify(name)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        raise ValueError(f"{name} has no location")

    # DDL ---------------------------------------------------------------
    def drop(self, name: str) -> None:
        """Drop a relation by its actual kind; nothing happens when it is absent."""
        kind = self.kind(name)
        if kind == "VIEW":
            self.spark.sql(f"DROP VIEW {self.qualify(name)}")
        elif kind == "TABLE":
            self.spark.sql(f"DROP TABLE {self.qualify(name)}")

    def rename(self, src: str, dst: str) -> None:
        kind = self.kind(src)
        if kind is None:
            raise ValueError(f"cannot rename {src}: it does not exist")
        self.spark.sql(f"ALTER {kind} {self.qualify(src)} RENAME TO {self.qualify(dst)}")

    def register_external(self, name: str, path: str, fmt: str = "parquet") -> str:
        """Register files as an external table, so jobs and views can read them by name."""
        if not self.exists(name):
            self.spark.sql(f"CREATE TABLE {self.qualify(name)} USING {fmt} LOCATION {_sql_str(path)}")
        return name


# ---------------------------------------------------------------------------
# table creation and inserts
# ---------------------------------------------------------------------------

def _cast_partitions(df: DataFrame, layout: Layout) -> DataFrame:
    """Give partition columns their declared type and move them last."""
    if not layout.partitioned_by:
        return df
    parts = layout.partition_names
    missing = [p for p in parts if p not in df.columns]
    if missing:
        raise ValueError(f"partition columns {missing} are not in the rows")
    data = [F.col(c) for c in df.columns if c not in parts]
    return df.select(*data, *[F.col(p.name).cast(p.data_type).alias(p.name) for p in layout.partitioned_by])


def table_ddl(ws: Workspace, name: str, schema: StructType, layout: Layout = NO_LAYOUT) -> str:
    comments = dict(layout.column_comments)
    cols = []
    for f in schema.fields:
        comment = comments.get(f.name) or f.metadata.get("comment")
        col = f"{_q(f.name)} {f.dataType.simpleString()}"
        if comment:
            col += f" COMMENT {_sql_str(comment)}"
        cols.append(col)
    ddl = f"CREATE TABLE {ws.qualify(name)} ({', '.join(cols)}) USING parquet"
    # Spark's own SORTED BY clause only knows ascending columns.
    descends = any(descending for _, descending in layout.sort_keys)
    if layout.partitioned_by:
        ddl += " PARTITIONED BY (" + ", ".join(_q(p) for p in layout.partition_names) + ")"
    if layout.clustered_by:
        ddl += " CLUSTERED BY (" + ", ".join(_q(c) for c in layout.clustered_by) + ")"
        if layout.sorted_by and not descends:
            ddl += " SORTED BY (" + ", ".join(_q(c) for c, _ in layout.sort_keys) + ")"
        ddl += f" INTO {layout.buckets or DEFAULT_BUCKETS} BUCKETS"
    if layout.comment:
        ddl += f" COMMENT {_sql_str(layout.comment)}"
    props = dict(layout.properties)
    if layout.lifecycle is not None:
        props["lifecycle"] = str(layout.lifecycle)
    if layout.range_clustered_by and not layout.clustered_by:
        props[RANGE_CLUSTERED] = ",".join(layout.range_clustered_by)
    if layout.sorted_by and (RANGE_CLUSTERED in props or layout.clustered_by and descends):
        props[SORTED] = ",".join(layout.sorted_by)
    if props:
        ddl += " TBLPROPERTIES (" + ", ".join(f"{_sql_str(k)}={_sql_str(str(v))}" for k, v in props.items()) + ")"
    return ddl


def create_table(ws: Workspace, name: str, schema: StructType, layout: Layout = NO_LAYOUT) -> None:
    """Create an empty Parquet table with explicit DDL (never ``saveAsTable``)."""
    if layout.partitioned_by:
        parts = {p.name: p for p in layout.partitioned_by}
        fields = [f for f in schema.fields if f.name not in parts]
        by_name = {f.name: f for f in schema.fields}
        from pyspark.sql.types import StructField, _parse_datatype_string

        for p in layout.partitioned_by:
            base = by_name.get(p.name)
            fields.append(StructField(p.name, _parse_datatype_string(p.data_type), True,
                                      {"comment": p.comment} if p.comment else (base.metadata if base else {})))
        schema = StructType(fields)
    ws.spark.sql(table_ddl(ws, name, schema, layout))


def _layout_rows(df: DataFrame, layout: Layout) -> DataFrame:
    """Arrange rows so the files written match the layout.

    Hash clustering: one task per bucket, so each bucket is one file.  Range
    clustering: range partitions sorted inside, so files cover disjoint ranges.
    Partitioning: rebalanced by partition value, hot values split by adaptive
    execution.
    """
    if layout.clustered_by:
        n = layout.buckets or DEFAULT_BUCKETS
        out = df.repartition(n, *layout.clustered_by)
        if layout.sorted_by:
            out = out.sortWithinPartitions(*layout.partition_names, *layout.sort_order)
        return out
    if layout.range_clustered_by:
        if layout.files:
            out = df.repartitionByRange(layout.files, *layout.range_clustered_by)
        else:
            out = df.repartitionByRange(*layout.range_clustered_by)
        order = layout.sort_order or list(layout.range_clustered_by)
        return out.sortWithinPartitions(*order)
    if layout.partitioned_by:
        # Rebalance by the partition columns: adaptive execution splits a hot
        # partition value over several tasks and merges small ones, so each
        # task writes about one file of the advisory size.
        return df.hint("rebalance", *layout.partition_names)
    return df


def _target_columns(ws: Workspace, name: str) -> list[str]:
    kind = ws.kind(name)
    if kind is None:
        raise ValueError(f"table {ws.database}.{name} does not exist")
    if kind == "VIEW":
        raise ValueError(f"{ws.database}.{name} is a view; rows can only be written to a table")
    return ws.table_columns(name)


def select_for(df: DataFrame, columns: Sequence[str], fill_missing: bool = False) -> DataFrame:
    """Pick ``columns`` from ``df`` by name; missing ones become NULL when allowed."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing and not fill_missing:
        raise ValueError(f"rows lack the target columns {missing}")
    return df.select(*[F.col(c) if c in have else F.lit(None).alias(c) for c in columns])


def insert_into(ws: Workspace, name: str, df: DataFrame, overwrite: bool = False, dynamic: bool = False,
                fill_missing: bool = False, layout: Layout | None = None,
                observe: Observation | None = None, checks: Mapping[str, Column] | None = None) -> None:
    """Write rows into an existing table, matching columns by name.

    ``insertInto`` is positional, so the target's columns are selected first,
    partition columns last.  ``dynamic`` replaces only the partitions present
    in the rows and keeps the rest (set as a session setting around the
    write, because the per-write option is ignored by ``insertInto``).
    """
    cols = _target_columns(ws, name)
    rows = select_for(df, cols, fill_missing=fill_missing)
    if layout is not None:
        rows = _layout_rows(rows, layout)
    if observe is not None and checks:
        rows = rows.observe(observe, *[c.alias(k) for k, c in checks.items()])
    elif observe is not None:
        raise ValueError("an observation needs checks to observe")
    settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic" if dynamic else "static"}
    if layout is not None and layout.clustered_by and any(descending for _, descending in layout.sort_keys):
        # A writer with one open file sorts rows by bucket first, which would undo their order.
        settings["spark.sql.maxConcurrentOutputFileWriters"] = OPEN_FILES
    with scoped_settings(ws.spark, settings):
        rows.write.insertInto(ws.qualify(name), overwrite=overwrite)


def bulk_overwrite(ws: Workspace, name: str, df: DataFrame) -> None:
    """Replace every row of an existing table, keeping its columns and their order.

    The new rows are computed aside in the table's own types first: a value
    that doesn't fit, or a source that fails, leaves the old rows in place.
    """
    rows = select_for(df, _target_columns(ws, name))
    types = ws.table(name).schema
    frozen = stage(ws, name + "__rows", rows.select(*[F.col(c).cast(types[c].dataType).alias(c) for c in rows.columns]))
    try:
        insert_into(ws, name, frozen, overwrite=True)
    finally:
        ws.drop(name + "__rows")


def partition_match(specs: Sequence[Mapping], cols: Sequence[str]) -> Column:
    """A predicate true for rows in one of the given partitions (NULL-safe), flat enough for thousands of them.

    The values of the first column form one list; several columns add a list
    of the others for each of its values, joined pairwise.
    """
    first, *others = cols
    groups: dict = {}
    for spec in specs:
        groups.setdefault(spec[first], []).append(spec)
    filled = [constant(v) for v in groups if v is not None]
    if not others:
        match = F.col(first).isin(filled) if filled else F.lit(False)
        return F.coalesce(match, F.lit(False)) | F.col(first).isNull() if None in groups else match
    terms = [F.col(first).eqNullSafe(constant(v)) & partition_match(part, others) for v, part in groups.items()] or [F.lit(False)]
    while len(terms) > 1:
        terms = [a | b for a, b in zip(terms[::2], terms[1::2])] + terms[len(terms) // 2 * 2 :]
    return terms[0]


def append_rows(ws: Workspace, name: str, df: DataFrame) -> None:
    """Append rows by column name; target columns the rows lack are stored as NULL."""
    insert_into(ws, name, df, fill_missing=True)


def table_layout(ws: Workspace, name: str) -> Layout:
    """The layout of an existing table, read back from the catalog."""
    cols = ws.columns(name)
    parts = tuple(PartitionColumn(c.name, c.dataType, c.description) for c in cols if c.isPartition)
    comments = {c.name: c.description for c in cols if c.description and not c.isPartition}
    described = {r[0]: r[1] for r in ws.spark.sql(f"DESCRIBE TABLE EXTENDED {ws.qualify(name)}").collect()}
    t = ws.spark.catalog.getTable(f"{ws.database}.{name}")
    props = {k: v for k, v in ws.properties(name).items() if not k.startswith("spark.") and k != "transient_lastDdlTime"}
    lifecycle = props.pop("lifecycle", None)
    ranges, order = (tuple(filter(None, props.pop(k, "").split(","))) for k in (RANGE_CLUSTERED, SORTED))
    buckets = int(described["Num Buckets"]) if "Num Buckets" in described else None
    stored_order = _listed(described.get("Sort Columns")) if buckets else ()
    return Layout(partitioned_by=parts, clustered_by=tuple(c.name for c in cols if c.isBucket), buckets=buckets,
                  sorted_by=order or stored_order, range_clustered_by=ranges, comment=t.description, column_comments=comments,
                  properties=props, lifecycle=int(lifecycle) if lifecycle else None)


def _listed(described: str | None) -> tuple[str, ...]:
    """Column names as table descriptions list them: ``[`a`, `b`]``."""
    return tuple(c.strip().strip("`") for c in (described or "").strip("[]").split(",") if c.strip())


def describe_table(ws: Workspace, name: str, comment: str | None = None, column_comments: Mapping[str, str] | None = None) -> None:
    """Give an existing table and its columns descriptions; columns that it lacks are passed over, others keep theirs."""
    if comment is not None and ws.spark.catalog.getTable(f"{ws.database}.{name}").description != comment:
        ws.spark.sql(f"COMMENT ON TABLE {ws.qualify(name)} IS {_sql_str(comment)}")
    for column in ws.columns(name):
        text = (column_comments or {}).get(column.name)
        if text is not None and text != column.description and not column.isPartition:
            ws.spark.sql(f"ALTER TABLE {ws.qualify(name)} ALTER COLUMN {_q(column.name)} COMMENT {_sql_str(text)}")


def create_table_like(ws: Workspace, name: str, source: str, layout: Layout = NO_LAYOUT) -> None:
    """Create an empty table with the columns, types and comments of a source table.

    Partition columns named in ``layout`` move last; the source must be a table.
    """
    kind = ws.kind(source)
    if kind != "TABLE":
        raise ValueError(f"{source} is {'a view' if kind else 'missing'}; a table is needed to clone from")
    fields = []
    for c in ws.columns(source):
        md = {"comment": c.description} if c.description else {}
        fields.append(_field(c.name, c.dataType, md))
    create_table(ws, name, StructType(fields), layout)


def _field(name: str, dtype: str, metadata: dict):
    from pyspark.sql.types import StructField, _parse_datatype_string

    return StructField(name, _parse_datatype_string(dtype), True, metadata)


# ---------------------------------------------------------------------------
# publishing
# ---------------------------------------------------------------------------

def restore_leftover(ws: Workspace, name: str) -> str | None:
    """Repair what a stopped publish left behind; returns what was done.

    A backup with no relation in place is renamed back; a backup next to a
    finished swap is dropped.  A half-built stage table is dropped.
    """
    backup = name + BACKUP_SUFFIX
    done = None
    if ws.exists(backup):
        if ws.exists(name):
            ws.drop(backup)
            done = "dropped backup"
        else:
            ws.rename(backup, name)
            done = "restored backup"
    ws.drop(name + STAGE_SUFFIX)
    return done


def _swap_in(ws: Workspace, name: str, stage: str, stop_after: str | None) -> None:
    backup = name + BACKUP_SUFFIX
    if ws.exists(name):
        ws.rename(name, backup)
    if stop_after == "backed_up":
        raise RunInterrupted(f"stopped after moving {name} aside")
    ws.rename(stage, name)
    ws.drop(backup)


def _with_old_layout(ws: Workspace, name: str, layout: Layout, columns: Sequence[str]) -> Layout:
    """Carry the layout and descriptions of the table that is rebuilt over to the new one; given ones win.

    What earlier runs recorded about their progress belongs to the old rows and stays behind.
    """
    if ws.kind(name) != "TABLE":
        return layout
    old = table_layout(ws, name)
    if not layout.arranged and {*old.partition_names, *old.clustered_by, *old.range_clustered_by, *(c for c, _ in old.sort_keys)} <= set(columns):
        layout = layout.with_(partitioned_by=old.partitioned_by, clustered_by=old.clustered_by, buckets=old.buckets,
                              sorted_by=old.sorted_by, range_clustered_by=old.range_clustered_by)
    comments = {c: text for c, text in old.column_comments.items() if c in columns}
    properties = {k: v for k, v in old.properties.items() if not k.startswith(PROGRESS)}
    return layout.with_(comment=layout.comment or old.comment, column_comments={**comments, **layout.column_comments},
                        properties={**properties, **layout.properties}, lifecycle=layout.lifecycle or old.lifecycle)


def publish_table(ws: Workspace, name: str, df: DataFrame, layout: Layout | None = None,
                  checks: Mapping[str, Column] | None = None, stop_after: str | None = None, in_place: bool = False) -> DataFrame:
    """Rebuild ``name`` from ``df`` as a table and swap it into place.

    ``checks`` are aggregates that must be 0; they are observed while the new
    table is written (one pass) and a violation drops the new table and leaves
    the old relation untouched.  ``stop_after`` (``"staged"`` or
    ``"backed_up"``) interrupts the swap on purpose.  ``in_place`` says that
    the rows lie as the layout wants already, so they aren't moved again.
    """
    restore_leftover(ws, name)
    layout = _with_old_layout(ws, name, layout or NO_LAYOUT, df.columns)
    stage = name + STAGE_SUFFIX
    rows = _cast_partitions(df, layout)
    create_table(ws, stage, rows.schema, layout)
    obs = Observation(f"checks_{unique_suffix()}") if checks else None
    try:
        insert_into(ws, stage, rows, layout=None if in_place else layout, observe=obs, checks=checks)
        if obs is not None:
            bad = {k: v for k, v in obs.get.items() if v}
            if bad:
                raise ContractViolation(f"checks failed for {name}: {bad}")
    except BaseException:
        ws.drop(stage)
        raise
    if stop_after == "staged":
        raise RunInterrupted(f"stopped after staging {name}")
    _swap_in(ws, name, stage, stop_after)
    return ws.table(name)


def publish_view(ws: Workspace, name: str, sql: str, stop_after: str | None = None) -> DataFrame:
    """Rebuild ``name`` as a stored view over catalog tables and swap it into place."""
    restore_leftover(ws, name)
    stage = name + STAGE_SUFFIX
    ws.spark.sql(f"CREATE VIEW {ws.qualify(stage)} AS {sql}")
    if stop_after == "staged":
        raise RunInterrupted(f"stopped after staging {name}")
    _swap_in(ws, name, stage, stop_after)
    return ws.table(name)


def materialize_table(ws: Workspace, name: str, df: DataFrame, layout: Layout | None = None) -> tuple[DataFrame, bool]:
    """Store a model as a table when absent; an existing table is left as it is."""
    restore_leftover(ws, name)
    if ws.exists(name):
        return ws.table(name), False
    return publish_table(ws, name, df, layout), True


def materialize_view(ws: Workspace, name: str, sql: str) -> DataFrame:
    """Create or replace a stored view; it stores no data and reads its sources live."""
    if ws.kind(name) == "TABLE":
        return publish_view(ws, name, sql)
    ws.spark.sql(f"CREATE OR REPLACE VIEW {ws.qualify(name)} AS {sql}")
    return ws.table(name)


@contextlib.contextmanager
def staging_table(ws: Workspace, name: str, df: DataFrame, layout: Layout | None = None) -> Iterator[DataFrame]:
    """Freeze ``df`` in a short-lived scratch table and yield the frozen rows.

    A leftover table of the same name is dropped first; the scratch table is
    dropped when the block ends, also on failure.  Its lifecycle defaults to
    one day so an abandoned one expires.
    """
    layout = layout or NO_LAYOUT
    if layout.lifecycle is None:
        layout = layout.with_(lifecycle=STAGING_LIFECYCLE_DAYS)
    ws.drop(name)
    try:
        rows = _cast_partitions(df, layout)
        create_table(ws, name, rows.schema, layout)
        insert_into(ws, name, rows)
        yield ws.table(name)
    finally:
        ws.drop(name)


def stage(ws: Workspace, name: str, df: DataFrame, observe: Observation | None = None,
          checks: Mapping[str, Column] | None = None) -> DataFrame:
    """Write ``df`` to a scratch table (replacing a leftover) and read it back.

    ``checks`` aggregates are observed during the write (no extra pass).
    """
    ws.drop(name)
    create_table(ws, name, df.schema, Layout(lifecycle=STAGING_LIFECYCLE_DAYS))
    insert_into(ws, name, df, observe=observe, checks=checks)
    return ws.table(name)


def enforce_contract(df: DataFrame, declared: StructType, not_null: Sequence[str] = ()) -> tuple[DataFrame, dict[str, Column]]:
    """Check names and types against a declaration and order columns as declared.

    Returns the rows in declared order and the not-null checks, to be observed
    while the rows are written (see ``publish_table``), so the rule is checked
    over all rows without a separate pass.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise ContractViolation("; ".join(problems))
    checks = {f"nulls_in_{c}": F.count_if(F.col(c).isNull()) for c in not_null}
    return df.select(*[f.name for f in declared.fields]), checks


def drop_partitions(ws: Workspace, name: str, specs: Sequence[Mapping[str, object]]) -> None:
    """Drop whole partitions, given as column -> value maps."""
    for spec in specs:
        parts = ", ".join(f"{_q(k)} = {_sql_literal(v)}" for k, v in spec.items())
        ws.spark.sql(f"ALTER TABLE {ws.qualify(name)} DROP IF EXISTS PARTITION ({parts})")


def _sql_literal(v) -> str:
    import datetime as dt

    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    if isinstance(v, dt.datetime):
        return f"TIMESTAMP_NTZ '{v.isoformat(sep=' ')}'"
    if isinstance(v, dt.date):
        return f"DATE '{v.isoformat()}'"
    return _sql_str(str(v))


def list_partitions(ws: Workspace, name: str) -> list[dict[str, str]]:
    """Partitions of a table as column -> text value maps (catalog metadata only)."""
    rows = ws.spark.sql(f"SHOW PARTITIONS {ws.qualify(name)}").collect()
    out = []
    for r in rows:
        spec = {}
        for part in r[0].split("/"):
            k, _, v = part.partition("=")
            from urllib.parse import unquote

            spec[k] = None if v == "__HIVE_DEFAULT_PARTITION__" else unquote(v)
        out.append(spec)
    return out
