"""Generate large, key-related tables from a declarative spec.

A spec is a set of rows (see the ``field_specs`` table): per table its
position, record count and ordered fields, each with a type (identity,
number, string, date, phone, email) and optional rules (seq, prefix, store,
ref ``parent/n``, value_range ``lo-hi``, options, delimiter, length).

Every table is ``spark.range`` over its row numbers with one column expression
per field, so generation is parallel and needs no driver loop over rows.
Randomness comes from hashing ``(seed, table, field, draw, row)``: the same
seed gives the same values at any parallelism and after any task retry.
Foreign keys are computed arithmetically from the fan-out (no join), and the
name and mail-domain lookups are joined by position.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FIELD_TYPES = ("identity", "number", "string", "date", "phone", "email")
DEFAULT_NAME_LENGTH = 100
EMAIL_DOMAIN_RANKS = 5
NAME_RANGE = 100_000
EXTRA_COLUMNS = {"full": "full_name", "parent": "parent_row"}


@dataclass(frozen=True)
class FieldSpec:
    table: str
    pos: int
    name: str
    type: str
    seq: int | None = None
    prefix: str | None = None
    store: int | None = None
    ref: str | None = None
    value_range: str | None = None
    options: str | None = None
    delimiter: str | None = None
    length: int | None = None

    @property
    def parent(self) -> str | None:
        return self.ref.split("/")[0] if self.ref else None

    @property
    def fanout(self) -> int:
        return int(self.ref.split("/")[1]) if self.ref else 1

    @property
    def kind(self) -> str:
        """Which generator applies: key, foreign_key, number, choice, label,
        name, date, phone or email."""
        if self.type == "identity":
            return "foreign_key" if self.ref else "key"
        if self.type == "string":
            if self.options is not None:
                return "choice"
            if self.seq == 1:
                return "label"
            return "name"
        return self.type


@dataclass
class TableSpec:
    name: str
    pos: int
    records: int
    fields: list[FieldSpec] = field(default_factory=list)

    @property
    def fanout(self) -> int:
        """n of the last identity field with ref 'parent/n', else 1."""
        fanouts = [f.fanout for f in self.fields if f.kind == "foreign_key"]
        return fanouts[-1] if fanouts else 1

    @property
    def rows(self) -> int:
        return self.records * self.fanout

    def stored_key(self) -> FieldSpec | None:
        keys = [f for f in self.fields if f.type == "identity" and not f.ref and f.store == 1]
        return keys[0] if keys else None


@dataclass
class Spec:
    name: str
    tables: list[TableSpec]

    def table(self, name: str) -> TableSpec:
        return next(t for t in self.tables if t.name == name)


# ---------------------------------------------------------------- validation

def spec_problems(field_specs: DataFrame) -> DataFrame:
    """Every problem that would stop generation, for all specs in the table:
    spec_name, table_name, field_name, problem (unknown_type, unknown_parent,
    bad_range). An empty ref or value_range counts as a missing one."""
    fs = field_specs.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("ref", "value_range")})
    unknown_type = (fs.where(~F.col("field_type").isin(*FIELD_TYPES)
                             | F.col("field_type").isNull())
                    .select("spec_name", "table_name", "field_name",
                            F.lit("unknown_type").alias("problem")))
    tables = (fs.select("spec_name", F.col("table_name").alias("parent"),
                        F.col("table_pos").alias("parent_pos")).distinct())
    refs = fs.where(F.col("ref").isNotNull()).withColumn(
        "parent", F.split_part(F.col("ref"), F.lit("/"), F.lit(1)))
    resolved = refs.join(tables, ["spec_name", "parent"], "left").where(
        F.col("parent_pos") < F.col("table_pos")).select("spec_id").distinct()
    unknown_parent = (refs.join(resolved, "spec_id", "left_anti")
                      .select("spec_name", "table_name", "field_name",
                              F.lit("unknown_parent").alias("problem")))
    lo = F.regexp_extract("value_range", r"^([0-9]+)-([0-9]+|NOW)$", 1)
    hi = F.regexp_extract("value_range", r"^([0-9]+)-([0-9]+|NOW)$", 2)
    is_date = F.col("field_type") == "date"
    well_formed = (lo != "") & (
        (hi == "NOW") & is_date
        | (hi.rlike("^[0-9]+$") & (lo.cast("decimal(38,0)") <= hi.cast("decimal(38,0)"))))
    bad = F.when(F.col("value_range").isNull(), is_date).otherwise(~well_formed)
    bad_range = (fs.where(F.col("field_type").isin("number", "date") & bad)
                 .select("spec_name", "table_name", "field_name",
                         F.lit("bad_range").alias("problem")))
    return unknown_type.unionByName(unknown_parent).unionByName(bad_range).distinct()


def load_spec(field_specs: DataFrame, spec_name: str) -> Spec:
    """Collect one spec's rows (metadata: one row per field) into a Spec."""
    rows = field_specs.where(F.col("spec_name") == spec_name).collect()
    if not rows:
        raise ValueError(f"spec {spec_name!r} has no fields")
    tables: dict[str, TableSpec] = {}
    for r in sorted(rows, key=lambda r: (r.table_pos, r.field_pos)):
        t = tables.setdefault(r.table_name, TableSpec(r.table_name, r.table_pos, r.records))
        t.fields.append(FieldSpec(r.table_name, r.field_pos, r.field_name, r.field_type, r.seq,
                                  r.prefix, r.store, r.ref or None, r.value_range or None, r.options,
                                  r.delimiter, r.length))
    return Spec(spec_name, sorted(tables.values(), key=lambda t: t.pos))


def validate_spec(field_specs: DataFrame, spec_name: str) -> None:
    """Raise ValueError listing the spec's problems, before any table is made."""
    problems = (spec_problems(field_specs.where(F.col("spec_name") == spec_name))
                .orderBy("table_name", "field_name", "problem").collect())
    if problems:
        listed = "; ".join(f"{p.table_name}.{p.field_name}: {p.problem}" for p in problems)
        raise ValueError(f"spec {spec_name!r} is invalid: {listed}")


# ---------------------------------------------------------------- drawing

def draw(seed: int, table: str, field_name: str, n: Column | int, number: int = 0) -> Column:
    """A uniform integer in [0, n) for each row, from a hash of the row."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(table), F.lit(field_name), F.lit(number), F.col("seq"))
    return F.pmod(h, n if isinstance(n, Column) else F.lit(int(n)))


def _range_bounds(value_range: str, as_of_year: int) -> tuple[int, int]:
    lo, hi = value_range.split("-")
    return int(lo), (as_of_year if hi.upper() == "NOW" else int(hi))


def gen_identity(prefix: str | None, row: Column) -> Column:
    """prefix (empty when null) followed by the row number."""
    return F.concat(F.lit(prefix or ""), row.cast("string"))


def gen_foreign_key(seq: Column, fanout: int, parent_rows: int, rounding: str = "half_even") -> Column:
    """Parent row of a child row: seq / n rounded (half to even, or floor),
    clamped to [1, parent rows]."""
    if fanout == 1:
        raw = seq
    elif rounding == "floor":
        raw = F.floor(seq / F.lit(fanout))
    else:
        raw = F.bround(seq.cast("decimal(38,6)") / F.lit(fanout), 0)
    return F.least(F.greatest(raw.cast("bigint"), F.lit(1)), F.lit(int(parent_rows)))


def gen_number(f: FieldSpec, seed: int) -> Column:
    if not f.value_range:
        return F.lit(None).cast("bigint")
    lo, hi = _range_bounds(f.value_range, 0)
    if lo == hi:
        return F.lit(lo).cast("bigint")
    return (F.lit(lo) + draw(seed, f.table, f.name, hi - lo)).cast("bigint")


def gen_choice(f: FieldSpec, seed: int) -> Column:
    options = f.options.split(",")
    return F.get(F.array(*[F.lit(o) for o in options]),
                 draw(seed, f.table, f.name, len(options)).cast("int"))


def gen_sequence_label(f: FieldSpec) -> Column:
    return F.concat(F.lit(f.prefix or ""), F.lit("-"), F.col("seq").cast("string"))


def gen_phone(f: FieldSpec, seed: int) -> Column:
    return F.format_string("%03d-%03d-%04d",
                           F.lit(100) + draw(seed, f.table, f.name, 900, 0),
                           F.lit(1) + draw(seed, f.table, f.name, 888, 1),
                           F.lit(1) + draw(seed, f.table, f.name, 9998, 2))


def gen_date(f: FieldSpec, seed: int, as_of_year: int) -> Column:
    lo, hi = _range_bounds(f.value_range, as_of_year)
    year = F.lit(lo) + draw(seed, f.table, f.name, hi - lo + 1, 0)
    month = F.lit(1) + draw(seed, f.table, f.name, 12, 1)
    first = F.make_date(year.cast("int"), month.cast("int"), F.lit(1))
    day = F.lit(1) + draw(seed, f.table, f.name, F.dayofmonth(F.last_day(first)).cast("bigint"), 2)
    return F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))


# ---------------------------------------------------------------- lookups

def indexed_names(person_names: DataFrame, range_ids: int = NAME_RANGE) -> tuple[DataFrame, int]:
    """The name list with its 0-based position in name_id order, and its length.

    Names are numbered within ranges of ``range_ids`` ids, one task a range, and
    moved on by the number of names in the ranges before."""
    ranged = person_names.withColumn("range", F.floor(F.col("name_id") / range_ids))
    sizes = ranged.groupBy("range").count()
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy("name_id")) - 1
    numbered = ranged.withColumn("place", place).join(offsets, "range")
    return numbered.select((F.col("before") + F.col("place")).alias("idx"), "name"), person_names.count()


def email_domains(mail_domains: DataFrame) -> DataFrame:
    """Ranks 1..5 of the domain list (at most five rows: rank is unique)."""
    return (mail_domains.where(F.col("rank").between(1, EMAIL_DOMAIN_RANKS))
            .select(F.col("rank").alias("_rank"), F.col("domain").alias("_domain")))


def gen_name(df: DataFrame, f: FieldSpec, seed: int, names: DataFrame, n_names: int
               ) -> DataFrame:
    """Add ``__full_<field>``: entry seq three times while seq < L, else
    entries i, i-1, i-2 for a drawn i in [2, L-1], joined by the delimiter."""
    seq = F.col("seq")
    i = F.lit(2) + draw(seed, f.table, f.name, max(n_names - 2, 1))
    early = seq < F.lit(n_names)
    positions = [F.when(early, seq).otherwise(i - k) for k in range(3)]
    out = df
    for k, pos in enumerate(positions):
        part = f"__part{k}_{f.name}"
        out = (out.withColumn("__pos", pos)
               .join(names.select(F.col("idx").alias("__pos"), F.col("name").alias(part)),
                     "__pos", "left").drop("__pos"))
    delim = f.delimiter if f.delimiter is not None else ""
    full = F.concat_ws(delim, *[F.col(f"__part{k}_{f.name}") for k in range(3)])
    return out.withColumn(f"__full_{f.name}", full).drop(
        *[f"__part{k}_{f.name}" for k in range(3)])


def gen_email(df: DataFrame, f: FieldSpec, seed: int, domains: DataFrame,
              full_name: Column) -> DataFrame:
    """Add ``__email_<field>``: the uncut full name without spaces, '@', and
    the domain of a drawn rank among the first five (a five-row lookup)."""
    rank = (F.lit(1) + draw(seed, f.table, f.name, EMAIL_DOMAIN_RANKS)).cast("bigint")
    joined = (df.withColumn("_rank", rank)
              .join(F.broadcast(domains), "_rank", "left").drop("_rank"))
    email = F.concat(F.regexp_replace(full_name, " ", ""), F.lit("@"), F.col("_domain"))
    return joined.withColumn(f"__email_{f.name}", email).drop("_domain")


# ---------------------------------------------------------------- tables

@dataclass
class Lookups:
    names: DataFrame
    n_names: int
    domains: DataFrame


def make_lookups(person_names: DataFrame, mail_domains: DataFrame) -> Lookups:
    names, n = indexed_names(person_names)
    return Lookups(names, n, email_domains(mail_domains))


def gen_table(spark: SparkSession, spec: Spec, table: str, seed: int, lookups: Lookups,
                   as_of_year: int, rounding: str = "half_even", scale: float = 1.0,
                   typed: bool = False, keep_helpers: bool = False,
                   num_partitions: int | None = None, only: set[str] | None = None) -> DataFrame:
    """Rows 1..rows of one spec table, fields in spec order. With ``only``, just
    the named fields are made, and looked-up names only where those need them.

    Values are text unless ``typed`` (numbers bigint, dates date).
    ``scale`` multiplies every table's record count, keeping the key
    relations intact.
    """
    t = spec.table(table)
    rows = table_rows(t, scale)
    df = spark.range(1, rows + 1, numPartitions=num_partitions).withColumnRenamed("id", "seq")
    last_name: str | None = None
    values: list[Column] = []
    made = [f for f in t.fields if only is None or f.name in only]
    if any(f.kind == "email" for f in made):
        made = [f for f in t.fields if f in made or f.kind == "name"]
    for f in made:
        kind = f.kind
        if kind == "key":
            col = gen_identity(f.prefix, F.col("seq"))
        elif kind == "foreign_key":
            parent = spec.table(f.parent)
            prow = gen_foreign_key(F.col("seq"), f.fanout, table_rows(parent, scale), rounding)
            df = df.withColumn(f"__parent_{f.name}", prow)
            key = parent.stored_key()
            col = gen_identity(key.prefix if key else None, F.col(f"__parent_{f.name}"))
        elif kind == "number":
            col = gen_number(f, seed)
        elif kind == "choice":
            col = gen_choice(f, seed)
        elif kind == "label":
            col = gen_sequence_label(f)
        elif kind == "name":
            df = gen_name(df, f, seed, lookups.names, lookups.n_names)
            length = f.length if f.length is not None else DEFAULT_NAME_LENGTH
            col = F.substring(F.col(f"__full_{f.name}"), 1, int(length))
            last_name = f.name
        elif kind == "phone":
            col = gen_phone(f, seed)
        elif kind == "date":
            col = gen_date(f, seed, as_of_year)
        elif kind == "email":
            df = gen_email(df, f, seed, lookups.domains,
                           F.col(f"__full_{last_name}") if last_name else F.lit(""))
            col = F.col(f"__email_{f.name}")
        else:
            raise ValueError(f"unknown field type {f.type!r} in {table}.{f.name}")
        values.append((col if typed else col.cast("string")).alias(f.name))
    helpers = [c for c in df.columns if c.startswith("__")] if keep_helpers else []
    return df.select(*(["seq"] if keep_helpers else []), *values, *helpers)


def table_rows(t: TableSpec, scale: float = 1.0) -> int:
    """Rows of a table with its record count scaled: records x scale x n."""
    return int(round(t.records * scale)) * t.fanout


def gen_dataset(spark: SparkSession, field_specs: DataFrame, spec_name: str, seed: int,
                     lookups: Lookups, as_of_year: int, scale: float = 1.0,
                     rounding: str = "half_even") -> dict[str, DataFrame]:
    """Validate the spec, then build every table in table order."""
    validate_spec(field_specs, spec_name)
    spec = load_spec(field_specs, spec_name)
    return {t.name: gen_table(spark, spec, t.name, seed, lookups, as_of_year, rounding,
                                   scale) for t in spec.tables}


def field_values(spark: SparkSession, spec: Spec, wanted_field: Callable[[FieldSpec], bool],
                 seed: int, lookups: Lookups, as_of_year: int, extra: tuple[str, ...] = (),
                 rounding: str = "half_even") -> DataFrame | None:
    """Long form (table_name, field_name, seq, value, *extra) of every field
    accepted by ``wanted_field`` across the spec's tables."""
    parts = []
    for t in spec.tables:
        wanted = [f for f in t.fields if wanted_field(f)]
        if not wanted:
            continue
        df = gen_table(spark, spec, t.name, seed, lookups, as_of_year, rounding,
                            typed=True, keep_helpers=True, only={f.name for f in wanted})
        for f in wanted:
            cols = [F.lit(t.name).alias("table_name"), F.lit(f.name).alias("field_name"),
                    F.col("seq"), F.col(f.name).alias("value")]
            for e in extra:
                cols.append(F.col(f"__{e}_{f.name}").alias(EXTRA_COLUMNS[e]))
            parts.append(df.select(*cols))
    return reduce(DataFrame.unionByName, parts) if parts else None


def key_coverage(spec: Spec, tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign-key field: child rows, distinct parents referred to, and
    child rows whose value is no key of the parent (expected 0)."""
    parts = []
    for t in spec.tables:
        for f in t.fields:
            if f.kind != "foreign_key":
                continue
            parent = spec.table(f.parent)
            key = parent.stored_key()
            parent_keys = tables[parent.name].select(F.col(key.name).alias("_v")).distinct()
            child = tables[t.name].select(F.col(f.name).alias("_v"))
            marked = child.join(parent_keys.withColumn("_hit", F.lit(True)), "_v", "left")
            parts.append(marked.agg(
                F.lit(t.name).alias("table_name"), F.lit(f.name).alias("field_name"),
                F.count(F.lit(1)).alias("child_rows"),
                F.count_distinct(F.when(F.col("_hit"), F.col("_v"))).alias("parents_used"),
                F.count_if(F.col("_hit").isNull()).alias("unresolved")))
    return reduce(DataFrame.unionByName, parts)
