"""Table contracts: typed columns plus named integrity rules.

A :class:`Contract` is an immutable value describing one target table: its
columns with their target types, length limits and required flags, its
primary key, its foreign keys and its named value checks. Contracts are
evolved the way a DBA alters a table: :meth:`Contract.widen` raises a length
limit and :meth:`Contract.drop_rule` retires a named rule; both return a new
contract and leave the data untouched.

Rule names follow one scheme everywhere:

* ``NOT_NULL:<COL>`` for a required column,
* ``LENGTH:<COL>`` for a text column with a length limit,
* ``TYPE:<COL>`` for a column whose values must convert to a non-text type,
* the declared names of the primary key, foreign keys and checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

INT = "int"
STRING = "string"

# Inclusive range of the 32-bit signed INT target type.
INT_MIN = -2147483648
INT_MAX = 2147483647


@dataclass(frozen=True)
class ColumnSpec:
    """One target column. ``name`` is the upper-case name of the table DDL."""

    name: str
    type: str = STRING
    max_length: int | None = None
    required: bool = False

    @property
    def field(self) -> str:
        """Name of the DataFrame column carrying this target column."""
        return self.name.lower()

    @property
    def is_text(self) -> bool:
        return self.type == STRING


@dataclass(frozen=True)
class Check:
    """A named value rule over one column, judged on the converted value.

    Kinds:

    * ``one_of``: value in ``values``; ``fold_case_rtrim`` compares the way a
      case-insensitive host collation that ignores trailing blanks would.
    * ``at_least``: value >= ``lower``.
    * ``year_between``: ``lower`` <= value <= the year of the as-of date.
    * ``contains``: value contains ``text``.

    A check is broken only when its predicate is false; NULL passes.
    """

    name: str
    column: str
    kind: str
    values: tuple = ()
    lower: object = None
    text: str | None = None
    fold_case_rtrim: bool = False

    @property
    def is_value_list(self) -> bool:
        return self.kind == "one_of"


@dataclass(frozen=True)
class ForeignKey:
    name: str
    column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class Rule:
    """A rule reference: its name, its kind and the column it guards."""

    name: str
    kind: str  # not_null | length | type | primary_key | foreign_key | check
    column: str


@dataclass(frozen=True)
class Contract:
    table: str
    columns: tuple[ColumnSpec, ...]
    key_column: str
    key_name: str
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[Check, ...] = ()
    version: int = 1
    dropped: tuple[str, ...] = field(default=())

    # ----------------------------------------------------------------- lookup
    def column(self, name: str) -> ColumnSpec:
        for spec in self.columns:
            if spec.name == name.upper():
                return spec
        raise KeyError(f"{self.table} has no column {name}")

    @property
    def key(self) -> ColumnSpec:
        return self.column(self.key_column)

    @property
    def fields(self) -> list[str]:
        return [c.field for c in self.columns]

    def rules(self) -> list[Rule]:
        """Every rule of the contract, in a stable order."""
        out: list[Rule] = []
        for c in self.columns:
            if c.required:
                out.append(Rule(f"NOT_NULL:{c.name}", "not_null", c.name))
        for c in self.columns:
            if c.is_text and c.max_length is not None:
                out.append(Rule(f"LENGTH:{c.name}", "length", c.name))
        for c in self.columns:
            if not c.is_text:
                out.append(Rule(f"TYPE:{c.name}", "type", c.name))
        out.append(Rule(self.key_name, "primary_key", self.key_column))
        for fk in self.foreign_keys:
            out.append(Rule(fk.name, "foreign_key", fk.column))
        for ck in self.checks:
            out.append(Rule(ck.name, "check", ck.column))
        return out

    def rule_names(self) -> list[str]:
        return [r.name for r in self.rules()]

    def has_rule(self, name: str) -> bool:
        return name in self.rule_names()

    def check(self, name: str) -> Check:
        for ck in self.checks:
            if ck.name == name:
                return ck
        raise KeyError(f"{self.table} has no check {name}")

    # -------------------------------------------------------------- evolution
    def widen(self, column: str, max_length: int) -> "Contract":
        """Raise the length limit of a text column; values stay as they are.

        Narrowing is refused: it could turn stored rows into violations.
        """
        spec = self.column(column)
        if not spec.is_text or spec.max_length is None:
            raise ValueError(f"{self.table}.{spec.name} has no length limit")
        if max_length < spec.max_length:
            raise ValueError(
                f"{self.table}.{spec.name}: {max_length} is narrower than {spec.max_length}"
            )
        cols = tuple(
            replace(c, max_length=max_length) if c.name == spec.name else c
            for c in self.columns
        )
        return replace(self, columns=cols, version=self.version + 1)

    def drop_rule(self, name: str) -> "Contract":
        """Retire a named check or foreign key. An unknown name is an error."""
        if any(ck.name == name for ck in self.checks):
            checks = tuple(ck for ck in self.checks if ck.name != name)
            return replace(self, checks=checks, version=self.version + 1,
                           dropped=self.dropped + (name,))
        if any(fk.name == name for fk in self.foreign_keys):
            fks = tuple(fk for fk in self.foreign_keys if fk.name != name)
            return replace(self, foreign_keys=fks, version=self.version + 1,
                           dropped=self.dropped + (name,))
        raise KeyError(f"{self.table} has no droppable rule named {name}")


def one_of(name: str, column: str, values, fold_case_rtrim: bool = False) -> Check:
    return Check(name, column.upper(), "one_of", values=tuple(values),
                 fold_case_rtrim=fold_case_rtrim)


def at_least(name: str, column: str, lower) -> Check:
    return Check(name, column.upper(), "at_least", lower=lower)


def year_between(name: str, column: str, lower: int) -> Check:
    """From ``lower`` to the current year (the year of the as-of date)."""
    return Check(name, column.upper(), "year_between", lower=lower)


def contains(name: str, column: str, text: str) -> Check:
    return Check(name, column.upper(), "contains", text=text)
