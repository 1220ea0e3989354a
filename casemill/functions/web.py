"""URL parsing. Unlike ``parse_url``, these functions accept scheme-less URLs, app links and malformed URLs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.functions.columns import ColumnOrName

# Optional scheme prefix before the host.
SCHEME_PATTERN = r"\A(?:http://|https://|android-app://)?+"


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, including any port: everything after the scheme up to the first '/' or '?'."""
    return F.regexp_extract(url, SCHEME_PATTERN + r"([^/?]*)", 1)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path without its leading slash, up to the first '?'. It is empty if no slash follows the host."""
    return F.regexp_extract(url, SCHEME_PATTERN + r"[^/?]*+/([^?]*)", 1)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the undecoded value of the first query parameter called ``name``, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(url, rf"[?&]{re.escape(name)}=([^&]*)", 1), F.lit("")
    )
