"""Relocating, masking and taking apart the paths of backup files."""

import json
import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_repeat,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    upper,
    when,
)

from backtrail.functions.text_index import let, find_substring_indices

Rewrites = Iterable[tuple[str, str]]

_HOST = r"\A(?:\\\\|https://)([^\\/]*)"
_SHARE_HOST = r"\A(\\\\)[^\\]*"

# The capital I with a dot is the one letter whose lower case is two code points.
_DOTTED_I = "(?-i:[iI]\u0307|\u0130)"

_LOOP_WIDTH = 8


def replace_ignoring_case(text: Column, old: Column, new: Column) -> Column:
    """Replace every literal occurrence of `old`; the rest of the text keeps its case."""
    pattern = concat(
        lit("(?iu)"), regexp_replace(_escape_regex(old), _DOTTED_I, _DOTTED_I)
    )
    replaced = regexp_replace(text, pattern, _escape_regex(new))
    return when(old == "", text).otherwise(replaced)


def apply_path_rewrites(path: Column, rewrites: Rewrites) -> Column:
    """Apply (old, new) pairs in order; gives the `path`, the `rules_applied` and their `numbers`.

    Only rules that change the path count, and they are numbered from 0. Most rules miss most paths.
    An index finds the next one whose text occurs in a caseless copy of the path, so a path costs
    one scan per rule that hits it, however many there are. They are data and do not deepen plans.
    """
    pairs = [{"old": old, "new": new} for old, new in rewrites]
    rules = from_json(lit(json.dumps(pairs)), "array<struct<old string, new string>>")
    caseless = [pair["old"].lower().upper() for pair in pairs]

    def state(text: Column, numbers: Column, last: Column) -> Column:
        fields = {
            "path": text,
            "rules_applied": size(numbers),
            "numbers": numbers,
            "last": last,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def step(before: Column) -> Column:
        text, numbers = before["path"], before["numbers"]

        def apply(number: Column) -> Column:
            def advanced(after: Column) -> Column:
                more = when(after != text, array_append(numbers, number)).otherwise(
                    numbers
                )
                return state(coalesce(after, text), more, number)

            rule = get(rules, number)
            replaced = let(
                rule, lambda own: replace_ignoring_case(text, own["old"], own["new"])
            )
            return let(replaced, advanced)

        found = find_substring_indices(upper(lower(text)), caseless)
        return let(
            array_min(F.filter(found, lambda number: number > before["last"])), apply
        )

    return _iterate_until_done(
        state(path, array().cast("array<int>"), lit(-1)), step, len(pairs)
    )


def extract_storage_host(path: Column) -> Column:
    """The lower-case host of a share or URL; null for drives, tapes and virtual devices."""
    host = regexp_extract(lower(path), _HOST, 1)
    return when(~host.isin("", "."), host)


def mask_share_host(path: Column) -> Column:
    """The path with the host of a share hidden."""
    return regexp_replace(path, _SHARE_HOST, "$1masked")


def _iterate_until_done(
    state: Column, step: Callable[[Column], Column], times: int
) -> Column:
    """Take at least so many steps, or stop as soon as the state's `last` is null.

    An expression cannot leave a loop early, so short loops are nested: once the work is done, each
    level idles through only a few more turns.
    """

    def turn(before: Column, _: Column) -> Column:
        inner = math.ceil(times / _LOOP_WIDTH)
        after = _iterate_until_done(before, step, inner) if inner > 1 else step(before)
        return when(before["last"].isNull(), before).otherwise(after)

    return aggregate(array_repeat(lit(0), min(times, _LOOP_WIDTH)), state, turn)


def _escape_regex(text: Column) -> Column:
    """Text that stands for itself, both in a pattern and in a replacement."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
