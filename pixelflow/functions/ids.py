"""The three spellings of a user ID and the conversions between them.

A uid is 16 bytes written as 32 upper-case hex digits. Its cookie form is the standard base64
of the same bytes with every 4-byte word byte-reversed; partners receive the URL-safe base64
of those bytes without padding. Log fields carry the hex form behind a cookie name, as in
`ruid=0100007F...`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelflow.functions.fields import MISSING, _col

COOKIE_PREFIX = "ruid="
# Reverses every 4-byte word of a 32-digit hex text; applying it twice is the identity.
_WORD_SWAP = ("(..)(..)(..)(..)", "$4$3$2$1")


def uid_from_field(c) -> Column:
    """The hex after the cookie name of a logged uid field, upper-cased; NULL for `-`."""
    c = _col(c)
    return F.when(c != F.lit(MISSING), F.upper(F.regexp_replace(c, "^" + COOKIE_PREFIX, "")))


def hit_uid(got="uid_got", issued="uid_set") -> Column:
    """Tracking hits prefer the received cookie over the newly issued one."""
    return F.coalesce(uid_from_field(got), uid_from_field(issued))


def sync_uid(got="uid_got", issued="uid_set") -> Column:
    """Sync responses prefer the newly issued cookie over the received one."""
    return F.coalesce(uid_from_field(issued), uid_from_field(got))


def uid_field_is_valid(c) -> Column:
    """A uid field is `-` or the cookie name followed by exactly 32 hex digits, either case."""
    c = _col(c)
    return (c == F.lit(MISSING)) | c.rlike("^" + COOKIE_PREFIX + "[0-9A-Fa-f]{32}$")


def _standard_base64(c: Column) -> Column:
    """Cookie text as standard padded base64: spaces and `-` become `+`, `_` becomes `/`."""
    t = F.translate(c, " -_", "++/")
    pad = F.pmod(F.lit(4) - F.pmod(F.length(t), F.lit(4)), F.lit(4))
    return F.concat(t, F.repeat(F.lit("="), pad))


def cookie_to_uid(c) -> Column:
    """Canonical hex uid of a cookie in either base64 alphabet, padded or not; NULL if invalid.

    Only text that is base64 of exactly 16 bytes is accepted (22 symbols and `==`).
    """
    b64 = _standard_base64(_col(c))
    valid = b64.rlike("^[A-Za-z0-9+/]{22}==$")
    return F.when(valid, F.regexp_replace(F.hex(F.unbase64(b64)), *_WORD_SWAP))


def uid_to_cookie(uid) -> Column:
    """Standard base64 cookie form of a 32-digit hex uid."""
    return F.base64(F.unhex(F.regexp_replace(_col(uid), *_WORD_SWAP)))


def uid_to_partner_id(uid) -> Column:
    """URL-safe, unpadded base64 form of a uid, as partners receive it (22 characters)."""
    return F.regexp_replace(F.translate(uid_to_cookie(uid), "+/", "-_"), "=+$", "")


def cookie_is_fragile(cookie) -> Column:
    """Cookie text that contains `+` or `/` does not survive URL handling intact."""
    return _col(cookie).rlike("[+/]")
