"""Column expressions for web access logs in combined log format.

A line is, in full::

    host ident user [dd/MMM/yyyy:HH:mm:ss +hhmm] "request" status size ["referer" "agent"]

host, ident and user are runs of non-blank characters; single spaces separate fields;
quoted text may hold backslash escapes but no bare double quote; status has three
digits; size is digits or ``-``; referer and agent are optional together. Any other
line is malformed.

All parsing is JVM-side: one full-match test plus one regular-expression pass that
captures every field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double-quoted string whose inside holds escapes (\x) but no bare quote.
# Possessive loops keep matching linear on long request lines.
_QUOTED = r'"(?:[^"\\]*+(?:\\.[^"\\]*+)*+)"'

#: Full-line pattern of the combined (or common) log format; groups:
#: 1 host, 2 ident, 3 user, 4 time, 5 request, 6 status, 7 size, 8 quoted referer, 9 quoted agent.
LOG_PATTERN = (
    r"^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "
    r"(" + _QUOTED + r") (\d{3}) (\d+|-)"
    r"(?: (" + _QUOTED + r") (" + _QUOTED + r"))?\z"
)

#: Time layout inside the brackets (day/month-name/year:hh:mm:ss zone offset).
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

#: Browser families, tested in this order on the lower-cased user agent; the first
#: family whose substring list matches wins, and anything else is OTHER.
BROWSER_RULES = [
    ("OTHER", ["opera", "outlook", "msoffice"]),
    ("IE", ["msie", "trident/"]),
    (
        "OTHER",
        [
            "firefox", "chrome", "safari", "applewebkit", "seamonkey", "konqueror",
            "thunderbird", "bot", "spider", "crawler", "slurp",
        ],
    ),
    ("MOZILLA", ["mozilla"]),
]

#: The three families every browser report lists, zeros included.
BROWSER_FAMILIES = ["IE", "MOZILLA", "OTHER"]


def is_log_line(line: Column) -> Column:
    """True when the whole line follows the log grammar (false for null)."""
    return F.coalesce(line.rlike(LOG_PATTERN), F.lit(False))


def _group(line: Column, idx: int) -> Column:
    return F.regexp_extract(line, LOG_PATTERN, idx)


#: Separator placed between the captured groups by one regex replacement. Lines that
#: contain it fall back to one extraction per group.
_SEP = "\u0001"
_ALL_GROUPS = _SEP.join(f"${i}" for i in range(1, 10))


def log_groups(line: Column) -> Column:
    """ARRAY of the nine capture groups of a line that follows the grammar, else null.

    One regular-expression replacement rewrites a matching line into its groups joined
    by a separator (a non-participating group gives ''); a line that does not match is
    left as it is and splits into fewer than nine parts. The parts are tested inside an array,
    where Spark computes them once instead of once per use. Lines holding the separator
    take the slower path of one extraction per group.
    """
    parts = F.split(F.regexp_replace(line, LOG_PATTERN, _ALL_GROUPS), _SEP, -1)
    fast = F.get(F.filter(F.array(parts), lambda groups: F.size(groups) == 9), F.lit(0))
    slow = F.when(line.rlike(LOG_PATTERN), F.array(*[_group(line, i) for i in range(1, 10)]))
    return F.when(F.contains(line, F.lit(_SEP)), slow).otherwise(fast)


def fields_from_groups(g: Column) -> Column:
    """Struct of the parsed fields from the ``log_groups`` array of a matching line.

    ip, ts (instant, zone offset applied), request, status INT, bytes BIGINT (null for
    ``-`` and for numbers beyond its range), referer and user_agent (null when the line ends after the size).
    """
    size = g[6]
    return F.struct(
        g[0].alias("ip"),
        F.try_to_timestamp(g[3], F.lit(LOG_TIME_FORMAT)).alias("ts"),
        _strip(g[4]).alias("request"),
        g[5].cast("int").alias("status"),
        size.try_cast("long").alias("bytes"),
        F.when(F.length(g[7]) >= 2, _strip(g[7])).alias("referer"),
        F.when(F.length(g[8]) >= 2, _strip(g[8])).alias("user_agent"),
    )


def _strip(quoted: Column) -> Column:
    """Text between the outer quotes of a quoted field."""
    return F.substring(quoted, F.lit(2), F.length(quoted) - F.lit(2))


def browser_family(agent: Column, lowered: bool = False) -> Column:
    """IE, MOZILLA or OTHER from the lower-cased agent; first matching rule wins.

    Pass ``lowered=True`` when ``agent`` is already lower-cased (for example computed
    once in its own projection).
    """
    lowered = agent if lowered else F.lower(agent)
    expr = None
    for family, needles in BROWSER_RULES:
        hit = None
        for needle in needles:
            cond = F.contains(lowered, F.lit(needle))
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(family)) if expr is None else expr.when(hit, F.lit(family))
    return F.coalesce(expr.otherwise(F.lit("OTHER")), F.lit("OTHER"))
