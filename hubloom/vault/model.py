"""Declarative Data Vault table definitions. These describe the schema; loading logic is generic."""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum, auto
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame

from hubloom.schema import TEXT, TIMESTAMP, Field

if TYPE_CHECKING:
    from hubloom.vault.run import Run

LOAD_DTS = Field("load_dts", TIMESTAMP, required=True)
RECORD_SOURCE = Field("record_source", TEXT, required=True, max_length=100)
HASH_DIFF = Field("hash_diff", TEXT, required=True)


class ModelError(ValueError):
    """Raised when a table definition is inconsistent or does not match its sources."""


@dataclass(frozen=True)
class Constant:
    """A string literal used as part of a key."""

    text: str


# The source columns and constants of a business key, in hashing order.
KeyParts = tuple[str | Constant, ...]


@dataclass(frozen=True, kw_only=True)
class Attribute(Field):
    """A descriptive column, by default copied from the source column of the same name.

    Attributes:
        copy_of: Source column name, if it differs from the attribute name.
        derive: Builds the column expression from the source columns and ``load_dts``. Satellites
            with change detection also expose ``version_no``, the 1-based version number per key.
        hidden: Whether the column is stored only for business rules and not exposed to readers.
    """

    copy_of: str | None = None
    derive: Callable[[], Column] | None = field(default=None, compare=False)
    hidden: bool = False

    @property
    def source_column(self) -> str | None:
        """The source column to copy, or None for a derived attribute."""
        return None if self.derive else self.copy_of or self.name


def hash_column_name(table_name: str) -> str:
    """Return the hash key column name for a hub or link."""
    return f"{table_name}_hk"


def _hash_field(table_name: str, required: bool = True) -> Field:
    return Field(hash_column_name(table_name), TEXT, required=required)


@dataclass(frozen=True)
class VaultTable:
    """Base class for vault table definitions."""

    name: str

    @property
    def fields(self) -> tuple[Field, ...]:
        """The stored columns, starting with the hash key."""
        raise NotImplementedError

    @property
    def visible_columns(self) -> list[str]:
        """The names of the stored columns exposed to readers."""
        return [
            f.name for f in self.fields if not (isinstance(f, Attribute) and f.hidden)
        ]

    @property
    def hash_column(self) -> str:
        """The hash key column name. Satellites use their parent's hash key."""
        return self.fields[0].name

    @property
    def primary_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return (self.hash_column,)

    @property
    def parents(self) -> tuple[str, ...]:
        """The tables whose hash keys this table references as foreign keys."""
        return ()

    @property
    def keys_by_source(self) -> Mapping[str, KeyParts]:
        """The business key parts in each of the table's sources, by source name."""
        return {}

    @property
    def end_dated(self) -> bool:
        """Whether a row is valid only until the next version of its key."""
        return False


@dataclass(frozen=True)
class Hub(VaultTable):
    """A table with one row per distinct business key across all loads of ``sources``."""

    business_key: tuple[Field, ...]
    sources: Mapping[str, KeyParts]

    @property
    def fields(self) -> tuple[Field, ...]:
        key_fields = (
            replace(key_field, required=True) for key_field in self.business_key
        )
        return (_hash_field(self.name), *key_fields, LOAD_DTS, RECORD_SOURCE)

    @property
    def keys_by_source(self) -> Mapping[str, KeyParts]:
        return self.sources


@dataclass(frozen=True)
class Link(VaultTable):
    """A table with one row per relationship or event between hubs.

    ``hubs`` maps each hub to its key in the source, or to None if the source has no key for it.
    """

    source: str
    key: KeyParts
    hubs: Mapping[str, KeyParts | None]
    attributes: tuple[Attribute, ...] = ()

    @property
    def fields(self) -> tuple[Field, ...]:
        hub_fields = (
            _hash_field(hub, required=key is not None) for hub, key in self.hubs.items()
        )
        return (
            _hash_field(self.name),
            *hub_fields,
            *self.attributes,
            LOAD_DTS,
            RECORD_SOURCE,
        )

    @property
    def parents(self) -> tuple[str, ...]:
        return tuple(self.hubs)

    @property
    def keys_by_source(self) -> Mapping[str, KeyParts]:
        return {self.source: self.key}


class Versioning(Enum):
    """Determines when a satellite stores an incoming row.

    Attributes:
        HISTORY: Store new or changed rows, each valid until the next version (SCD Type 2).
        CHANGES: Store new or changed rows, without end dates.
        DELIVERIES: Store the row in every run that receives it, whether or not it changed.
    """

    HISTORY = auto()
    CHANGES = auto()
    DELIVERIES = auto()


@dataclass(frozen=True)
class Satellite(VaultTable):
    """A table that tracks the attributes of a hub or link over time.

    ``compared`` lists the source columns of the hash diff and defaults to all copied columns.
    """

    parent: str
    source: str
    key: KeyParts
    attributes: tuple[Attribute, ...]
    versioning: Versioning = Versioning.HISTORY
    compared: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[Field, ...]:
        return (
            _hash_field(self.parent),
            LOAD_DTS,
            *self.attributes,
            HASH_DIFF,
            RECORD_SOURCE,
        )

    @property
    def primary_key(self) -> tuple[str, ...]:
        return (self.hash_column, LOAD_DTS.name)

    @property
    def parents(self) -> tuple[str, ...]:
        return (self.parent,)

    @property
    def keys_by_source(self) -> Mapping[str, KeyParts]:
        return {self.source: self.key}

    @property
    def end_dated(self) -> bool:
        return self.versioning is Versioning.HISTORY

    @property
    def diff_columns(self) -> tuple[str, ...]:
        """The source columns of the hash diff, in hashing order."""
        return self.compared or _copied_source_columns(self.attributes)


@dataclass(frozen=True)
class ComputedSatellite(VaultTable):
    """A satellite whose rows are computed by a business rule.

    Attributes:
        compute: Returns a run's new rows, containing the parent's hash key and ``attributes``.
        inputs: Vault tables that ``compute`` reads. A run writes these first.
        sources: Sources that ``compute`` reads.
        sub_key: Attributes that distinguish multiple rows for the same key within a run.
        record_source: Overrides the model's record source for this table.
        closes_previous: Whether a new row end-dates the previous row for the same key.
        dated: Whether ``compute`` also returns each row's event day, which must match the parent's
            if the parent has one.
        auxiliary: Whether the table is only an input to other rules and is excluded from reports.
    """

    parent: str
    attributes: tuple[Field, ...]
    compute: Callable[["Run"], DataFrame]
    inputs: tuple[str, ...] = ()
    sources: tuple[str, ...] = ()
    sub_key: tuple[str, ...] = ()
    record_source: str | None = None
    closes_previous: bool = False
    dated: bool = False
    auxiliary: bool = False

    @property
    def fields(self) -> tuple[Field, ...]:
        return (_hash_field(self.parent), LOAD_DTS, *self.attributes, RECORD_SOURCE)

    @property
    def primary_key(self) -> tuple[str, ...]:
        return (self.hash_column, LOAD_DTS.name, *self.sub_key)

    @property
    def parents(self) -> tuple[str, ...]:
        return (self.parent,)

    @property
    def end_dated(self) -> bool:
        return self.closes_previous


def _copied_source_columns(attributes: tuple[Attribute, ...]) -> tuple[str, ...]:
    return tuple(
        attribute.source_column for attribute in attributes if attribute.source_column
    )


def key_columns(key: KeyParts) -> list[str]:
    """Return the distinct source columns of a key."""
    return list(dict.fromkeys(part for part in key if isinstance(part, str)))


def get_table_dependencies(table: VaultTable) -> tuple[str, ...]:
    """Return the names of the vault tables that a run must write before ``table``."""
    return table.inputs if isinstance(table, ComputedSatellite) else ()


def _required_source_columns(table: VaultTable, source: str) -> Iterator[str]:
    yield from key_columns(table.keys_by_source[source])
    if isinstance(table, Link):
        yield from _copied_source_columns(table.attributes)
    if isinstance(table, Satellite):
        yield from _copied_source_columns(table.attributes) + table.compared


@dataclass(frozen=True)
class VaultModel:
    """A validated set of table definitions.

    Attributes:
        declared: Table definitions in dependency order, each after its parents and inputs.
        record_source: Record source value written to loaded rows.
        event_times: Event time column of each event source. A key that includes this column can
            only recur on the same day, so a run compares it with the stored rows for the run's
            event days instead of the full history.
        selected: Names of the selected tables, or None for all tables. See :meth:`only`.
    """

    declared: tuple[VaultTable, ...]
    record_source: str
    event_times: Mapping[str, str] = field(default_factory=dict)
    selected: frozenset[str] | None = None

    def __post_init__(self) -> None:
        known_tables: dict[str, VaultTable] = {}
        for table in self.declared:
            error = next(_find_declaration_errors(table, known_tables), None)
            if error:
                raise ModelError(f"{table.name}: {error}")
            known_tables[table.name] = table

    def __getitem__(self, name: str) -> VaultTable:
        for table in self.tables:
            if table.name == name:
                return table
        raise KeyError(f"the model has no table {name}")

    @property
    def tables(self) -> list[VaultTable]:
        """The selected tables, in declaration order."""
        return [
            t for t in self.declared if self.selected is None or t.name in self.selected
        ]

    @property
    def names(self) -> list[str]:
        """The names of :attr:`tables`."""
        return [table.name for table in self.tables]

    @property
    def reported_names(self) -> list[str]:
        """The names of the selected tables, excluding auxiliary tables."""
        return [
            table.name
            for table in self.tables
            if not (isinstance(table, ComputedSatellite) and table.auxiliary)
        ]

    @property
    def sources(self) -> list[str]:
        """The names of the sources that the selected tables read."""
        sources_per_table = (
            (
                table.sources
                if isinstance(table, ComputedSatellite)
                else table.keys_by_source
            )
            for table in self.tables
        )
        return sorted({source for sources in sources_per_table for source in sources})

    def only(self, *names: str) -> "VaultModel":
        """Return a model restricted to the named tables and their transitive inputs."""
        selected_names = {self[name].name for name in names}
        for table in reversed(self.tables):
            if table.name in selected_names:
                selected_names.update(get_table_dependencies(table))
        return replace(self, selected=frozenset(selected_names))

    def with_text_limits(self, max_lengths: Mapping[str, int]) -> "VaultModel":
        """Return a copy of the model with the given maximum lengths, keyed by column name."""

        def apply_max_lengths(table: VaultTable) -> VaultTable:
            columns_attr = "business_key" if isinstance(table, Hub) else "attributes"
            columns = (
                replace(
                    column, max_length=max_lengths.get(column.name, column.max_length)
                )
                for column in getattr(table, columns_attr)
            )
            return replace(table, **{columns_attr: tuple(columns)})

        return replace(self, declared=tuple(map(apply_max_lengths, self.declared)))

    def event_source(self, table: VaultTable) -> str | None:
        """Return the table's only source if its event time is part of the key, otherwise None."""
        if len(table.keys_by_source) != 1:
            return None
        [(source, key)] = table.keys_by_source.items()
        return source if self.event_times.get(source) in key else None

    def is_dated(self, table: VaultTable) -> bool:
        """Return whether the table is stored with an event day column."""
        if isinstance(table, ComputedSatellite):
            return table.dated
        return self.event_source(table) is not None

    def is_plain_relationship(self, link: Link) -> bool:
        """Return whether a link has no attributes or event time, so source rows may share a key."""
        return not link.attributes and not self.is_dated(link)

    def shares_event_day(self, child: VaultTable, parent: VaultTable) -> bool:
        """Return whether child rows always have the same event day as their parent rows."""
        source = self.event_source(parent)
        if isinstance(child, ComputedSatellite):
            return source is not None and child.dated
        return source is not None and self.event_source(child) == source

    def check_sources(self, sources: Mapping[str, DataFrame]) -> None:
        """Raise :class:`ModelError` if a source or column required by the model is missing."""
        missing_sources = [name for name in self.sources if name not in sources]
        if missing_sources:
            raise ModelError(f"unknown sources {missing_sources}")
        columns = {name: set(sources[name].columns) for name in self.sources}
        for table in self.tables:
            for source in table.keys_by_source:
                missing = sorted(
                    set(_required_source_columns(table, source)) - columns[source]
                )
                if missing:
                    raise ModelError(
                        f"{table.name}: unknown columns {missing} in {source}"
                    )


def _find_declaration_errors(
    table: VaultTable, known_tables: Mapping[str, VaultTable]
) -> Iterator[str]:
    """Yield validation errors for a table definition, given the tables declared before it."""
    column_names = [column.name for column in table.fields]
    for name in (table.name, *column_names):
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            yield f"{name!r} is not a plain name"
    if table.name in known_tables:
        yield "declared twice"
    yield from (
        f"column {name} is repeated"
        for name, n in Counter(column_names).items()
        if n > 1
    )
    yield from (
        f"unknown input {name}"
        for name in get_table_dependencies(table)
        if name not in known_tables
    )
    if any(not key_columns(key) for key in table.keys_by_source.values()):
        yield "a key needs at least one column"

    if isinstance(table, Hub):
        if {len(key) for key in table.sources.values()} != {len(table.business_key)}:
            yield "it needs sources, each giving every part of the business key"
    elif isinstance(table, Link):
        yield from _find_link_errors(table, known_tables)
    else:
        yield from _find_satellite_errors(table, known_tables)


def _find_link_errors(
    link: Link, known_tables: Mapping[str, VaultTable]
) -> Iterator[str]:
    for name, key in link.hubs.items():
        hub = known_tables.get(name)
        if not isinstance(hub, Hub):
            yield f"unknown hub {name}"
        elif key is not None and len(key) != len(hub.business_key):
            yield f"the key of {name} has {len(hub.business_key)} parts"
        elif key is not None and not set(key_columns(key)) <= set(link.key):
            yield f"the link's key must include the key of {name}"


def _find_satellite_errors(
    satellite: Satellite | ComputedSatellite, known_tables: Mapping[str, VaultTable]
) -> Iterator[str]:
    parent = known_tables.get(satellite.parent)
    if not isinstance(parent, Hub | Link):
        yield f"unknown hub or link {satellite.parent}"
    elif isinstance(satellite, Satellite):
        if {len(key) for key in parent.keys_by_source.values()} != {len(satellite.key)}:
            yield f"its key does not have the parts of the key of {parent.name}"
        if not satellite.diff_columns:
            yield "it has no column to compare"
