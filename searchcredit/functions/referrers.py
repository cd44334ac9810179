"""Column expressions that read search touches out of referrer URLs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors. The patterns work on the lower-cased
referrer and follow how a standard URL splitter reads it:

* leading characters with code point 32 or less are dropped, and tabs, CR and
  LF are removed everywhere, before anything else;
* the host follows an optional scheme and ``//``, skips user info up to the
  last ``@`` and ends before ``/``, ``?``, ``#`` or ``:``; without ``//``
  there is no host;
* the query is the text after the first ``?`` and before the first ``#``;
* a ``%`` not followed by two hex digits stays literal when decoding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRIP_PATTERN = r"^[\x00-\x20]+|[\t\r\n]"
HOST_PATTERN = r"^(?:[a-z][a-z0-9+.\-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
QUERY_PATTERN = r"^[^?#]*\?([^#]*)"
BAD_ESCAPE_PATTERN = r"%(?![0-9a-fA-F]{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_referrer(referrer) -> Column:
    """Lower-cased referrer (Unicode lower case); a missing referrer is empty text."""
    return F.lower(F.coalesce(_col(referrer), F.lit("")))


def stripped_referrer(referrer) -> Column:
    """Normalized referrer with leading control/space characters and tabs/newlines removed."""
    text = normalized_referrer(referrer)
    # Few referrers have such characters. Only texts that start with one (or are empty) sort before "!".
    odd = (text < "!") | text.contains("\t") | text.contains("\r") | text.contains("\n")
    return F.when(odd, F.regexp_replace(text, STRIP_PATTERN, "")).otherwise(text)


def referrer_host(referrer) -> Column:
    """Host of the referrer URL; empty text when the URL has no ``//`` authority."""
    return F.regexp_extract(stripped_referrer(referrer), HOST_PATTERN, 1)


def base_domain(referrer) -> Column:
    """Last two dot-separated labels of the host, the host itself without a dot, else ''."""
    return F.substring_index(referrer_host(referrer), ".", -2)


def query_string(referrer) -> Column:
    """Query part of the stripped referrer ('' when there is none)."""
    return F.regexp_extract(stripped_referrer(referrer), QUERY_PATTERN, 1)


def decode_query_value(value) -> Column:
    """Form-decodes a query value: '+' is a space, %XX is UTF-8, a bare '%' stays literal."""
    return F.try_url_decode(F.regexp_replace(_col(value), BAD_ESCAPE_PATTERN, "%25"))


def search_keyword(referrer, param) -> Column:
    """Decoded first non-empty value of query parameter ``param`` (a column), else null.

    The query is split at '&'; a part counts when it starts with ``param=`` and
    has something after the '='. The parameter name is compared literally.
    """
    prefix = F.concat(_col(param), F.lit("="))
    parts = F.split(query_string(referrer), "&")
    hits = F.filter(
        parts,
        lambda part: part.startswith(prefix) & (F.length(part) > F.length(prefix)),
    )
    first = F.get(hits, 0)
    raw_value = F.substr(first, F.length(prefix) + 1)
    return F.when(first.isNotNull(), decode_query_value(raw_value))
