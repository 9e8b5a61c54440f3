"""Masking of e-mail addresses and phone numbers as native column expressions.

These replace per-value Python functions: the same rules written with ``instr``, ``substring`` and ``repeat``
run inside generated code over whole tables.  Short or malformed values keep the permissive behaviour
(nothing raises; odd values stay readable) unless ``strict=True`` is asked for, which stars every character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowforge.functions.text import strip_unicode


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_email(c, strict: bool = False) -> Column:
    """Keep the first character, the character before the first ``@`` and everything from that ``@`` on.

    With ``p`` the 1-based position of the first ``@``: first character, ``max(p - 3, 0)`` stars, the
    character at ``p - 1`` (the last character when ``p = 1``), then the rest from ``p``.  No trimming.
    Values without ``@``, empty strings and NULL are returned unchanged (``strict`` stars them instead,
    NULL excepted).
    """
    value = _col(c)
    at = F.instr(value, "@")
    before_at = value.substr(F.when(at == 1, F.lit(-1)).otherwise(at - 1), F.lit(1))
    masked = F.concat(
        value.substr(F.lit(1), F.lit(1)),
        F.repeat(F.lit("*"), F.greatest(at - 3, F.lit(0))),
        before_at,
        value.substr(at, F.length(value)),
    )
    fallback = F.repeat(F.lit("*"), F.length(value)) if strict else value
    return F.when(at > 0, masked).otherwise(fallback)


def mask_middle(c, keep: int = 2, strip: bool = True, strict: bool = False) -> Column:
    """Keep ``keep`` characters at each end and star the rest, inner spaces included.

    With ``strip`` the value is first trimmed of Unicode whitespace.  Values shorter than ``2 * keep``
    repeat characters (``'123'`` with ``keep=2`` gives ``'1223'``) unless ``strict`` stars them whole.
    """
    value = strip_unicode(c) if strip else _col(c)
    n = F.length(value)
    masked = F.concat(
        F.left(value, F.lit(keep)),
        F.repeat(F.lit("*"), F.greatest(n - 2 * keep, F.lit(0))),
        F.right(value, F.lit(keep)),
    )
    if strict:
        return F.when(n <= 2 * keep, F.repeat(F.lit("*"), n)).otherwise(masked)
    return masked


def mask_columns(df, rules: dict, prefix: str | None = None):
    """Apply ``{column: Column -> Column}`` rules in one projection.

    With ``prefix`` the masked values go to new columns named ``prefix + column`` beside the originals;
    otherwise they replace the columns in place (column order is kept).
    """
    if prefix is None:
        return df.withColumns({name: rule(F.col(name)) for name, rule in rules.items()})
    return df.withColumns({prefix + name: rule(F.col(name)) for name, rule in rules.items()})
