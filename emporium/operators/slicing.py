"""Evaluate measures under a caller's grouping and filters.

``evaluate(model, measures, by, filters)`` plays the role of a dashboard's
filter context:

* ``by`` names the group columns and ``filters`` maps attribute names to
  predicates.  An attribute is a fact column, a calendar attribute of the
  purchase date (computed in place, no calendar join), or an attribute of the
  customer, product or seller dimension (looked up through the fact's key; a
  fact row counts once under each distinct value, and under NULL when none
  matches).
* Leaves of all requested measures are grouped into *contexts* -- the view,
  group columns and filters that remain after a leaf's overrides and removed
  columns.  Each context is one aggregation pipeline; contexts other than
  the caller's are joined back null-safely on the group columns they keep.
* Measures of different facts are aggregated on their own fact and joined
  side by side (drill-across), so no fact multiplies another.

Scale: additive contexts aggregate the fact by dimension key before each
dimension lookup, so a hot seller or product is one row per task by the time
it is joined.  Distinct counts go through an explicit (groups, entity) level,
which spreads even a hot group over the shuffle by order or person.  Many
evaluations over one model share their largest shuffles: see
:func:`kept_by_order`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.aggregates import (
    MONEY_TOTAL,
    blank_if_zero,
    count_where,
    exact_mean,
    flag,
    ratio,
)
from emporium.functions.calendar import CALENDAR_ATTRIBUTES, calendar_attribute
from emporium.operators.joins import join_on_groups, lookup_join
from emporium.operators.measures import (
    MEASURES,
    PAYMENTS,
    PEOPLE,
    PERSON,
    REVIEWS,
    SALES,
    VIEW_ENTITY,
    VIEW_FACT,
    Leaf,
    Measure,
    Override,
    same,
)


@dataclass(frozen=True)
class Dimension:
    name: str
    table: str
    key: str
    attributes: tuple[str, ...]
    views: frozenset[str]


DIMENSIONS: dict[str, Dimension] = {
    "customer": Dimension(
        "customer",
        "dim_customer",
        "customer_id",
        ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
        frozenset({SALES, PEOPLE, REVIEWS, PAYMENTS}),
    ),
    "product": Dimension(
        "product",
        "dim_product",
        "product_id",
        (
            "product_category",
            "product_name_lenght",
            "product_description_lenght",
            "product_photos_qty",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
            "product_volume_cm3",
        ),
        frozenset({SALES, PEOPLE}),
    ),
    "seller": Dimension(
        "seller",
        "dim_seller",
        "seller_id",
        ("seller_zip_code_prefix", "seller_city", "seller_state"),
        frozenset({SALES, PEOPLE}),
    ),
}
DATE_ATTRIBUTES = ("calendar_date", *CALENDAR_ATTRIBUTES)
BASE_VIEW = {SALES: SALES, REVIEWS: REVIEWS, PAYMENTS: PAYMENTS}

# What facts kept by order hold: their own columns, and attributes of the
# customer.  Ids of products and sellers would cost more than they save.
KEPT_COLUMNS: dict[str, tuple[str, ...]] = {
    SALES: ("order_id", "purchase_date", "order_status_group", "price"),
    REVIEWS: (
        "order_id",
        "purchase_date",
        "total_delivery_days",
        "days_vs_estimate",
        "delivery_performance",
        "is_late_delivery",
        "review_score",
    ),
    PAYMENTS: (
        "order_id",
        "order_status_group",
        "payment_count",
        "total_payment_value",
        "max_installments",
        "payment_methods",
    ),
}
KEPT_ATTRIBUTES = {SALES: ("customer_unique_id", "customer_state"), REVIEWS: ("customer_state",), PAYMENTS: ()}
CUSTOMER_RECORDS = "__customer_records"


class Model:
    """The model tables a measure can read, taken from a mapping by name
    when first needed (a lazy mapping then plans only those tables).
    ``by_order`` holds facts prepared by :func:`kept_by_order`."""

    TABLES = (
        "fact_sales",
        "fact_order_payment",
        "fact_reviews",
        "dim_customer",
        "dim_product",
        "dim_seller",
    )

    def __init__(self, tables: Mapping[str, DataFrame], by_order: Mapping[str, DataFrame] | None = None):
        missing = [t for t in self.TABLES if t not in tables]
        if missing:
            raise ValueError(f"model tables missing: {missing}")
        self._tables = tables
        self.by_order = dict(by_order or {})

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> Model:
        return cls(tables)

    @property
    def fact_sales(self) -> DataFrame:
        return self._tables["fact_sales"]

    @property
    def fact_order_payment(self) -> DataFrame:
        return self._tables["fact_order_payment"]

    @property
    def fact_reviews(self) -> DataFrame:
        return self._tables["fact_reviews"]

    @property
    def dim_customer(self) -> DataFrame:
        return self._tables["dim_customer"]

    @property
    def dim_product(self) -> DataFrame:
        return self._tables["dim_product"]

    @property
    def dim_seller(self) -> DataFrame:
        return self._tables["dim_seller"]

    def view(self, name: str) -> DataFrame:
        if name == SALES:
            return self.fact_sales
        if name == REVIEWS:
            return self.fact_reviews
        if name == PAYMENTS:
            return self.fact_order_payment
        if name == PEOPLE:
            people = self.dim_customer.select(
                "customer_id", F.col("customer_unique_id").alias(PERSON)
            )
            return lookup_join(self.fact_sales, people, "customer_id")
        raise ValueError(f"unknown fact view {name!r}")

    def dimension(self, dim: Dimension, attributes: Sequence[str]) -> DataFrame:
        """(key, attributes) rows of a dimension; lookups keep distinct ones."""
        table = getattr(self, dim.table)
        return table.select(dim.key, *attributes)


# ---------------------------------------------------- facts kept by order


@contextmanager
def kept_by_order(model: Model) -> Iterator[Model]:
    """``model`` for many evaluations: the same results with less shuffling.

    The columns that most measures read are looked up, shuffled by order and
    persisted once per fact, so counting orders within any grouping needs no
    shuffle of its own.  Evaluations that filter, or read other columns, use
    the model's tables as before.  The kept rows are released at the end.
    """
    facts: dict[str, DataFrame] = {}
    try:
        for fact in KEPT_COLUMNS:
            facts[fact] = _by_order(model, fact).persist()
            facts[fact].count()  # plans can rely on the partitioning of stored rows only
        yield Model(model._tables, facts)
    finally:
        for rows in facts.values():
            rows.unpersist()


def _by_order(model: Model, fact: str) -> DataFrame:
    """A fact's kept columns, with the distinct records of each row's customer."""
    rows, kept, attributes = model.view(fact), KEPT_COLUMNS[fact], KEPT_ATTRIBUTES[fact]
    if attributes:
        records = model.dimension(DIMENSIONS["customer"], attributes).groupBy("customer_id").agg(
            F.collect_set(F.struct(*attributes)).alias(CUSTOMER_RECORDS)
        )
        rows = lookup_join(rows.select("customer_id", *kept), records, "customer_id", distinct=False)
        kept = (*kept, CUSTOMER_RECORDS)
    return rows.select(*kept).repartition("order_id")


def _kept_rows(model: Model, ctx: _Context, leaves: Sequence[Leaf]) -> DataFrame | None:
    """The context's rows with every attribute it reads, from the facts kept by
    order; None if those don't suffice.  As in a lookup, a row comes once under
    each distinct value of its customer's records."""
    fact = VIEW_FACT[ctx.view]
    if fact not in model.by_order or ctx.filters:
        return None
    rows = model.by_order[fact]
    read = [*ctx.by, *[o.column for lf in leaves for o in lf.conditions], *[lf.column for lf in leaves if lf.column]]
    others = [a for a in dict.fromkeys(read) if a not in rows.columns and a != PERSON]
    dates = [a for a in others if a in DATE_ATTRIBUTES and "purchase_date" in rows.columns]
    looked_up = [a for a in others if a not in dates]
    # Two attributes would have to be paired as in the customer's records.
    if len(looked_up) > 1 or not set(looked_up) <= set(KEPT_ATTRIBUTES[fact]):
        return None
    rows = rows.withColumns({a: _date_column(a) for a in dates})
    people = {PERSON: "customer_unique_id"} if ctx.view == PEOPLE else {}
    for name, attribute in {**people, **{a: a for a in looked_up}}.items():
        values = F.array_distinct(F.col(CUSTOMER_RECORDS).getField(attribute))
        rows = rows.withColumn(name, F.explode_outer(values))
    return rows


# ---------------------------------------------------------------- filters


def predicate(attribute: str, spec: Any) -> Column:
    """A filter on one attribute.  ``spec`` is a callable taking the column,
    a Column, a collection of allowed values (None allows NULL), or a single
    value (None means IS NULL)."""
    c = F.col(attribute)
    if isinstance(spec, Column):
        return spec
    if callable(spec):
        return spec(c)
    if isinstance(spec, (list, tuple, set, frozenset)):
        values = [v for v in spec if v is not None]
        p = c.isin(values) if values else F.lit(False)
        return p | c.isNull() if None in spec else p
    if spec is None:
        return c.isNull()
    return c == F.lit(spec)


# --------------------------------------------------------- context algebra


@dataclass(frozen=True)
class _Context:
    view: str
    by: tuple[str, ...]
    filters: tuple[str, ...]


def _excluded(leaf: Leaf) -> set[str]:
    out = set(leaf.removed)
    if leaf.removed_dimension:
        dim = DIMENSIONS[leaf.removed_dimension]
        out |= {dim.key, *dim.attributes}
    return out | {o.column for o in leaf.conditions}


def _context(leaf: Leaf, by: Sequence[str], filters: Iterable[str]) -> _Context:
    gone = _excluded(leaf)
    return _Context(
        leaf.view,
        tuple(c for c in by if c not in gone),
        tuple(k for k in filters if k not in gone),
    )


def _attribute_kind(view: str, columns: Sequence[str], attribute: str) -> tuple[str, Any]:
    if attribute in columns:
        return "fact", None
    if attribute in DATE_ATTRIBUTES and "purchase_date" in columns:
        return "date", None
    for dim in DIMENSIONS.values():
        if attribute in dim.attributes:
            if view not in dim.views:
                raise ValueError(
                    f"attribute {attribute!r} has no path to the {VIEW_FACT[view]} fact"
                )
            return "dim", dim
    raise ValueError(f"unknown attribute {attribute!r} for the {VIEW_FACT[view]} fact")


def _date_column(attribute: str) -> Column:
    d = F.col("purchase_date")
    return d if attribute == "calendar_date" else calendar_attribute(attribute, d)


# ------------------------------------------------------ leaf aggregations


def _when(leaf: Leaf, value: Column) -> Column:
    for override in leaf.conditions:
        value = F.when(override(), value)
    return value


def _partials(leaf: Leaf, name: str) -> list[Column]:
    """Row-level partial aggregates of an additive leaf."""
    if leaf.kind == "sum":
        return [F.sum(_when(leaf, F.col(leaf.column))).alias(f"{name}_s")]
    if leaf.kind == "count":
        return [F.count(_when(leaf, F.lit(1))).alias(f"{name}_c")]
    if leaf.kind == "mean":
        v = _when(leaf, F.col(leaf.column))
        return [F.sum(v).alias(f"{name}_s"), F.count(v).alias(f"{name}_c")]
    raise ValueError(leaf.kind)


def _merge(leaf: Leaf, name: str) -> list[Column]:
    """Partial aggregates of partials (sums of sums and of counts)."""
    cols = {"sum": ["_s"], "count": ["_c"], "mean": ["_s", "_c"]}[leaf.kind]
    return [F.sum(f"{name}{s}").alias(f"{name}{s}") for s in cols]


def _final_from_partials(leaf: Leaf, name: str) -> Column:
    if leaf.kind == "sum":
        return F.sum(f"{name}_s").cast(MONEY_TOTAL).alias(name)
    if leaf.kind == "count":
        return blank_if_zero(F.sum(f"{name}_c")).cast("bigint").alias(name)
    return exact_mean(F.sum(f"{name}_s"), F.sum(f"{name}_c")).alias(name)


def _compute_context(
    model: Model,
    ctx: _Context,
    leaves: Sequence[Leaf],
    names: Mapping[Leaf, str],
    filters: Mapping[str, Any],
) -> DataFrame:
    """One context's aggregate: ``ctx.by`` + one column per leaf."""
    kept = _kept_rows(model, ctx, leaves)
    if kept is not None:
        return _aggregate_rows(kept, ctx, leaves, names)
    rows = model.view(ctx.view)
    columns = rows.columns
    needed = list(dict.fromkeys([*ctx.by, *ctx.filters]))
    override_cols = [o.column for lf in leaves for o in lf.conditions]
    kinds = {a: _attribute_kind(ctx.view, columns, a) for a in [*needed, *override_cols]}

    for a, (kind, _) in kinds.items():
        if kind == "date":
            rows = rows.withColumn(a, _date_column(a))
    dims: dict[str, list[str]] = {}
    for a in needed + override_cols:
        kind, dim = kinds[a]
        if kind == "dim":
            dims.setdefault(dim.name, [])
            if a not in dims[dim.name]:
                dims[dim.name].append(a)
    row_filters = [k for k in ctx.filters if kinds[k][0] != "dim"]
    for k in row_filters:
        rows = rows.where(predicate(k, filters[k]))

    additive = all(lf.kind in ("sum", "count", "mean") for lf in leaves)
    dim_overrides = any(kinds[c][0] == "dim" for c in override_cols)
    if dims and additive and not dim_overrides:
        return _additive_through_lookups(model, ctx, leaves, names, filters, rows, kinds, dims)

    for dim_name, attrs in dims.items():
        shown = [a for a in attrs if a in ctx.by or a in override_cols]
        own = {k: filters[k] for k in ctx.filters if k in attrs}
        rows = _through_dimension(rows, model, DIMENSIONS[dim_name], shown, own)
    return _aggregate_rows(rows, ctx, leaves, names)


def _through_dimension(
    rows: DataFrame, model: Model, dim: Dimension, shown: Sequence[str], filters: Mapping[str, Any]
) -> DataFrame:
    """Keep the rows whose dimension record passes ``filters``, and attach the
    ``shown`` attributes.  Filters select rows and never repeat one, however
    many records a key has; a row without a record is judged as all NULL."""
    table = model.dimension(dim, list(dict.fromkeys([*shown, *filters])))
    if filters:
        passes = F.lit(True)
        for k, spec in filters.items():
            passes = passes & F.coalesce(predicate(k, spec), F.lit(False))
        flags = table.groupBy(dim.key).agg(F.max(passes).alias("__passes"))
        flagged = lookup_join(rows, flags, dim.key, distinct=False)
        missing = {k: F.lit(None).cast(table.schema[k].dataType) for k in filters}
        flagged = flagged.withColumns(missing)
        rows = flagged.where(F.coalesce(F.col("__passes"), passes)).select(*rows.columns)
        table = table.where(passes)
    return lookup_join(rows, table.select(dim.key, *shown), dim.key) if shown else rows


def _additive_through_lookups(model, ctx, leaves, names, filters, rows, kinds, dims):
    """Sums and counts: aggregate by dimension key first, then look up and
    re-aggregate, one dimension at a time."""
    row_by = [c for c in ctx.by if kinds[c][0] != "dim"]
    dim_list = [DIMENSIONS[d] for d in dims]
    keys = list(dict.fromkeys([*row_by, *[d.key for d in dim_list]]))
    partials = [p for lf in leaves for p in _partials(lf, names[lf])]
    merges = [p for lf in leaves for p in _merge(lf, names[lf])]
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"), *partials)
    joined: list[str] = []
    for i, dim in enumerate(dim_list):
        attrs = dims[dim.name]
        shown = [a for a in attrs if a in ctx.by]
        own = {k: filters[k] for k in ctx.filters if k in attrs}
        agg = _through_dimension(agg, model, dim, shown, own)
        joined += shown
        if i < len(dim_list) - 1:
            later = [d.key for d in dim_list[i + 1 :]]
            regroup = list(dict.fromkeys([*row_by, *later, *joined]))
            agg = agg.groupBy(*regroup).agg(F.sum("__rows").alias("__rows"), *merges)
    finals = [_final_from_partials(lf, names[lf]) for lf in leaves]
    return agg.groupBy(*ctx.by).agg(F.sum("__rows").alias("__rows"), *finals)


def _aggregate_rows(
    rows: DataFrame, ctx: _Context, leaves: Sequence[Leaf], names: Mapping[Leaf, str]
) -> DataFrame:
    by = list(ctx.by)
    counted = [lf for lf in leaves if lf.kind in ("distinct", "repeat")]
    additive = [lf for lf in leaves if lf.kind in ("sum", "count", "mean")]
    if not counted:
        partials = [p for lf in additive for p in _partials(lf, names[lf])]
        pre = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("__rows_c"), *partials)
        return pre.select(
            *by,
            F.col("__rows_c").alias("__rows"),
            *[_plain_final(lf, names[lf]) for lf in additive],
        )
    entity = VIEW_ENTITY[ctx.view]
    repeats = [lf for lf in counted if lf.kind == "repeat"]
    flags = [F.max(flag(_when(lf, F.lit(True)))).alias(f"{names[lf]}_f") for lf in counted]
    partials = [p for lf in additive for p in _partials(lf, names[lf])]
    merges = [p for lf in additive for p in _merge(lf, names[lf])]
    if repeats:
        level = rows.groupBy(*by, entity, "order_id").agg(
            F.count(F.lit(1)).alias("__rows"), *flags, *partials
        )
        level = level.groupBy(*by, entity).agg(
            F.sum("__rows").alias("__rows"),
            *[
                (F.sum if lf.kind == "repeat" else F.max)(f"{names[lf]}_f").alias(
                    f"{names[lf]}_f"
                )
                for lf in counted
            ],
            *merges,
        )
    else:
        level = rows.groupBy(*by, entity).agg(
            F.count(F.lit(1)).alias("__rows"), *flags, *partials
        )
    finals = []
    for lf in counted:
        f = F.col(f"{names[lf]}_f")
        hit = f > F.lit(lf.threshold) if lf.kind == "repeat" else f == F.lit(1)
        finals.append(blank_if_zero(count_where(hit)).cast("bigint").alias(names[lf]))
    finals += [_final_from_partials(lf, names[lf]) for lf in additive]
    return level.groupBy(*by).agg(F.sum("__rows").alias("__rows"), *finals)


def _plain_final(leaf: Leaf, name: str) -> Column:
    if leaf.kind == "sum":
        return F.col(f"{name}_s").cast(MONEY_TOTAL).alias(name)
    if leaf.kind == "count":
        return blank_if_zero(F.col(f"{name}_c")).cast("bigint").alias(name)
    return exact_mean(F.col(f"{name}_s"), F.col(f"{name}_c")).alias(name)


# ------------------------------------------------------------ public API


def resolve(measure: str | Measure) -> Measure:
    return measure if isinstance(measure, Measure) else MEASURES[measure]


def evaluate(
    model: Model,
    measures: Sequence[str | Measure],
    by: Sequence[str] = (),
    filters: Mapping[str, Any] | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Measures grouped by ``by`` under ``filters``.

    One row per group present among the filtered rows of each requested
    fact (NULL is a group value); rows whose measures are all NULL are left
    out unless ``keep_empty``.  With no ``by`` there is always one row.
    """
    by = list(by)
    filters = dict(filters or {})
    resolved = [resolve(m) for m in measures]
    facts = list(dict.fromkeys(m.fact for m in resolved))
    names: dict[Leaf, str] = {}
    for m in resolved:
        for lf in m.leaves:
            names.setdefault(lf, f"__m{len(names)}")

    frames = []
    for fact in facts:
        leaves = [lf for lf in names if VIEW_FACT[lf.view] == fact]
        main = _Context(BASE_VIEW[fact], tuple(by), tuple(filters))
        grouped: dict[_Context, list[Leaf]] = {main: []}
        for lf in leaves:
            grouped.setdefault(_context(lf, by, filters), []).append(lf)
        frame = _compute_context(model, main, grouped[main], names, filters)
        for ctx, ctx_leaves in grouped.items():
            if ctx == main:
                continue
            part = _compute_context(model, ctx, ctx_leaves, names, filters).drop("__rows")
            frame = join_on_groups(frame, part, list(ctx.by), how="left")
        frames.append(frame.drop("__rows"))

    out = frames[0]
    for f in frames[1:]:
        out = join_on_groups(out, f, by, how="full")
    values = [
        m.formula(*[F.col(names[lf]) for lf in m.leaves]).cast(m.dtype).alias(m.name)
        for m in resolved
    ]
    result = out.select(*by, *values)
    if by and not keep_empty:
        present = F.lit(False)
        for m in resolved:
            present = present | F.col(m.name).isNotNull()
        result = result.where(present)
    return result


def restrict(measure: str | Measure, column: str, condition, label: str | None = None) -> Measure:
    """A measure whose own filter on ``column`` replaces the caller's filter
    and grouping on that column (report-tool ``CALCULATE`` semantics).  The
    measure's own filters on other columns stay."""
    m = resolve(measure)

    def restricted(leaf: Leaf) -> Leaf:
        others = tuple(replace(o, also=()) for o in leaf.conditions if o.column != column)
        return replace(leaf, override=Override(column, label or f"{column}-restricted", condition, others))

    leaves = tuple(map(restricted, m.leaves))
    return Measure(f"{m.name}_restricted", m.fact, leaves, m.formula, m.dtype)


def share(
    measure: str | Measure,
    columns: Sequence[str] = (),
    dimension: str | None = None,
    name: str | None = None,
) -> Measure:
    """``measure`` over itself with the caller's filters and grouping on
    ``columns`` (or a whole ``dimension``) removed, as a fraction."""
    m = resolve(measure)
    if len(m.leaves) != 1:
        raise ValueError("share() needs a measure that is a single aggregate")
    leaf = m.leaves[0]
    total = leaf.without(*columns, dimension=dimension)
    return Measure(name or f"{m.name}_share", m.fact, (leaf, total), ratio, "double")


def count_qualifying(
    view: str = PEOPLE,
    override: Override | None = None,
    min_orders: int = 2,
    name: str = "qualifying_entities",
) -> Measure:
    """Entities of ``view`` (people) with at least ``min_orders`` distinct
    orders satisfying ``override`` within the group: the measure evaluated
    per entity, then the entities that pass are counted."""
    leaf = Leaf("repeat", view, "order_id", override, threshold=min_orders - 1)
    return Measure(name, VIEW_FACT[view], (leaf,), same, "bigint")


def count_entities(
    model: Model,
    entity: str,
    measure: str | Measure,
    passes: Callable[[Column], Column],
    by: Sequence[str] = (),
    filters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """``qualifying_entities`` per group: the values of ``entity``, any fact or
    dimension attribute, whose ``measure`` within the group passes.

    NULL is an entity like any other, a NULL measure never passes, and groups
    where none passes are left out.  Group columns that the measure ignores
    are ignored here too: their groups all show the same count.
    """
    m = resolve(measure)
    ignored = set.intersection(*(_excluded(leaf) for leaf in m.leaves))
    kept = [c for c in by if c not in ignored]
    each = evaluate(model, [m], by=list(dict.fromkeys([*kept, entity])), filters=filters)
    found = each.where(passes(F.col(m.name))).groupBy(*kept).agg(
        blank_if_zero(F.count(F.lit(1))).alias("qualifying_entities")
    )
    if len(kept) == len(by):
        return found
    groups = evaluate(model, [m], by=by, filters=filters, keep_empty=True).select(*by)
    counted = join_on_groups(groups, found, kept, how="left")
    return counted.where(F.col("qualifying_entities").isNotNull()).select(*by, "qualifying_entities")
