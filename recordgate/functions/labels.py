"""Security labels as Spark column expressions.

A label is an attribute expression: an OR of AND-clauses.  Clauses are
separated by ``|`` and attributes within a clause by ``&``; attributes are
trimmed and case-sensitive, and may contain spaces, dots and colons.

* a label that is empty after trimming is open to every reader;
* a null label is open to no reader;
* a malformed label (an empty operand, a parenthesis, or a repeated
  operator such as ``red&``, ``|red``, ``red||blue``, ``(red)``) is open
  to no reader;
* otherwise a reader sees the record when it holds every attribute of at
  least one clause.

Everything here is a built-in expression (``split``, ``transform``,
``exists``, ``forall``), so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CLAUSE_SEPARATOR = r"\|"
ATTRIBUTE_SEPARATOR = "&"


def _col(label: Column | str) -> Column:
    return F.col(label) if isinstance(label, str) else label


def raw_clauses(label: Column | str) -> Column:
    """array<array<string>>: clauses of the trimmed label, attributes trimmed."""
    trimmed = F.trim(_col(label))
    return F.transform(
        F.split(trimmed, CLAUSE_SEPARATOR, -1),
        lambda clause: F.transform(F.split(clause, ATTRIBUTE_SEPARATOR, -1), lambda a: F.trim(a)),
    )


def is_blank(label: Column | str) -> Column:
    """True for a label that is empty after trimming (open to all)."""
    return F.trim(_col(label)) == F.lit("")


def _has_bad_operand(raw: Column) -> Column:
    return F.exists(raw, lambda clause: F.exists(clause, lambda a: (a == F.lit("")) | a.rlike(r"[()]")))


def is_malformed(label: Column | str) -> Column:
    """True for a non-null, non-blank label with an empty operand or a parenthesis.

    Null for a null label; false for blank labels.
    """
    return (
        F.when(_col(label).isNull(), F.lit(None).cast("boolean"))
        .when(is_blank(label), F.lit(False))
        .otherwise(_has_bad_operand(raw_clauses(label)))
    )


def is_well_formed(label: Column | str) -> Column:
    """True when the label can admit a reader: blank, or a valid expression."""
    return _col(label).isNotNull() & ~F.coalesce(is_malformed(label), F.lit(True))


def _clauses_from(label: Column | str, raw: Column) -> Column:
    return (
        F.when(_col(label).isNull(), F.lit(None))
        .when(is_blank(label), F.array().cast("array<array<string>>"))
        .when(_has_bad_operand(raw), F.lit(None))
        .otherwise(raw)
    )


def clauses(label: Column | str) -> Column:
    """Clauses of a well-formed non-blank label; empty array when blank; null when null or malformed.

    The label is split once; the same parsed clauses serve the check and the result.
    """
    return _clauses_from(label, raw_clauses(label))


def attributes(label: Column | str) -> Column:
    """Distinct attributes a well-formed label mentions; empty for blank, null or malformed labels."""
    return F.coalesce(F.array_distinct(F.flatten(clauses(label))), F.array().cast("array<string>"))


def pattern(label: Column | str, unnamed: Column | str) -> Column:
    """A well-formed label with the attributes listed in ``unnamed`` written as their numbers in it.

    ``x&red|y`` without the names of x and y gives ``(1)&red|(3)``; no attribute has parentheses.
    """
    every = attributes(label)

    def written(a: Column) -> Column:
        return F.when(F.array_contains(unnamed, a), F.concat(F.lit("("), F.array_position(every, a), F.lit(")"))).otherwise(a)

    return F.array_join(F.transform(clauses(label), lambda clause: F.array_join(F.transform(clause, written), "&")), "|")


def canonical(label: Column | str) -> Column:
    """One text form per meaning: attributes and clauses made distinct and sorted.

    Sorting is binary (code point) order.  Blank labels become ``''``;
    null and malformed labels give null.
    """
    per_clause = F.transform(
        clauses(label), lambda clause: F.array_join(F.array_sort(F.array_distinct(clause)), "&")
    )
    return F.when(is_blank(label), F.lit("")).otherwise(
        F.array_join(F.array_sort(F.array_distinct(per_clause)), "|")
    )


def _absorbed(found: Column) -> Column:
    """``found`` (clauses as arrays of attributes) without those that hold another one whole."""
    return F.filter(
        found, lambda c: ~F.exists(found, lambda other: (F.size(other) < F.size(c)) & (F.size(F.array_except(other, c)) == 0))
    )


def product(labels: Column | str) -> Column:
    """The shortest label that admits exactly the readers whom every label of an array admits.

    Clauses are multiplied out, and those that hold another one whole are left out:
    ``a|b`` and ``c`` give ``a&c|b&c``, ``a`` and ``a|b`` give ``a``. Blank labels
    ask for nothing; null and malformed ones are passed over, so check for them first.
    """
    distinct = F.array_distinct(F.transform(_col(labels), lambda label: clauses(label)))
    asking = F.filter(distinct, lambda c: F.size(c) > 0)
    # A label of one clause asks for its attributes whatever the others say.
    asked = F.flatten(F.flatten(F.filter(asking, lambda c: F.size(c) == 1)))
    sure = F.array(F.array_sort(F.array_distinct(F.coalesce(asked, F.array().cast("array<string>")))))
    choices = F.filter(asking, lambda c: F.size(c) > 1)

    def multiplied(so_far: Column, label: Column) -> Column:
        joined = F.flatten(F.transform(so_far, lambda a: F.transform(label, lambda b: F.array_sort(F.array_distinct(F.concat(a, b))))))
        return _absorbed(F.array_distinct(joined))

    return F.array_join(F.array_sort(F.transform(F.aggregate(choices, sure, multiplied), lambda c: F.array_join(c, "&"))), "|")


def reader_attributes(attrs: Iterable[str]) -> list[str]:
    """Normalise a reader's attribute list: entries trimmed, blanks dropped, distinct."""
    seen: list[str] = []
    for a in attrs or []:
        if a is None:
            continue
        t = a.strip(" ")
        if t and t not in seen:
            seen.append(t)
    return seen


def visible_to(label: Column | str, reader: Iterable[str]) -> Column:
    """Boolean column: may a reader holding ``reader`` attributes see the record?

    Never null: null and malformed labels give false.
    """
    held = reader_attributes(reader)
    held_col = F.array(*[F.lit(a) for a in held]).cast("array<string>")
    return visible_to_column(label, held_col)


def visible_to_column(label: Column | str, held: Column) -> Column:
    """Like :func:`visible_to` where the reader's attributes are an array column.

    ``held`` should already be trimmed (see :func:`normalised_attribute_list`).
    """
    raw = raw_clauses(label)
    matches = F.exists(raw, lambda clause: F.forall(clause, lambda a: F.array_contains(held, a)))
    return (
        F.when(_col(label).isNull(), F.lit(False))
        .when(is_blank(label), F.lit(True))
        .when(_has_bad_operand(raw), F.lit(False))
        .otherwise(F.coalesce(matches, F.lit(False)))
    )


def normalised_attribute_list(attrs: Column | str) -> Column:
    """A principal's attribute array: null as empty, entries trimmed, blanks and repeats removed."""
    arr = F.coalesce(_col(attrs), F.array().cast("array<string>"))
    return F.array_distinct(F.filter(F.transform(arr, lambda a: F.trim(a)), lambda a: a.isNotNull() & (a != "")))
