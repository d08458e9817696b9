"""Column expressions for Wi-Fi scans, stored as ``bssid|rssi|flag`` readings delimited by ``;``.

Arguments are column names. Except for the two validity checks, the expressions expect well-formed input.
None of them raises on malformed input, so the optimizer can safely reorder them with a validity filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from atrium.defaults import NOT_CONNECTED

# Readings are repeated with a possessive quantifier so that long scans cannot overflow the JVM stack. Character
# classes use greedy quantifiers, which the JVM matches iteratively.
READING_PATTERN = r"[^|;]+\|-?[0-9]{1,3}\|[^|;]*"


def _bssid_sql(reading: str) -> str:
    return f"substring_index({reading}, '|', 1)"


def _rssi_sql(reading: str) -> str:
    return (
        f"try_cast(substring_index(substring_index({reading}, '|', 2), '|', -1) AS INT)"
    )


def _connected_sql(reading: str) -> str:
    return f"endswith({reading}, '|true')"


def _fingerprint_sql(scan: str) -> str:
    sorted_readings = f"""
        sort_array(transform(split({scan}, ';'), (piece, pos) ->
            named_struct('bssid', {_bssid_sql("piece")}, 'pos', pos, 'rssi', {_rssi_sql("piece")})))"""
    # The single-element array binds the sorted readings to a lambda variable, so they are evaluated once per row.
    return f"""
        transform(array({sorted_readings}), readings ->
            filter(readings, (reading, i) -> NOT reading.bssid <=> get(readings, i + 1).bssid))[0]"""


def is_valid_reading(reading: str) -> Column:
    """Check that a single reading has a BSSID, an RSSI of up to three digits and a flag."""
    return F.rlike(reading, F.lit(rf"\A{READING_PATTERN}\z"))


def is_valid_scan(scan: str = "wifi_infos") -> Column:
    """Check that every reading in the scan is well formed. The result is null for a null scan."""
    return F.rlike(scan, F.lit(rf"\A{READING_PATTERN}(?:;{READING_PATTERN})*+\z"))


def parse_reading(reading: str) -> list[Column]:
    """Parse a single reading into ``bssid``, ``rssi`` and ``connected`` columns."""
    return [
        F.expr(f"{_bssid_sql(reading)} AS bssid"),
        F.expr(f"{_rssi_sql(reading)} AS rssi"),
        F.expr(f"{_connected_sql(reading)} AS connected"),
    ]


def all_access_points(scan: str = "wifi_infos") -> Column:
    """Return the BSSID of every reading in scan order, including duplicates."""
    return F.expr(f"transform(split({scan}, ';'), piece -> {_bssid_sql('piece')})")


def distinct_access_points(scan: str = "wifi_infos") -> Column:
    """Return the distinct BSSIDs in the scan."""
    return F.array_distinct(all_access_points(scan))


def connected_wifi(scan: str = "wifi_infos") -> Column:
    """Return the BSSID of the last reading whose flag is exactly ``true``, or an empty string if there is none."""
    last_connected = f"try_element_at(filter(split({scan}, ';'), piece -> {_connected_sql('piece')}), -1)"
    return F.expr(f"coalesce({_bssid_sql(last_connected)}, '{NOT_CONNECTED}')")


def strongest_wifi(scan: str = "wifi_infos") -> Column:
    """Return the BSSID of the reading with the highest RSSI, breaking ties by scan order."""
    strongest = f"""
        array_min(transform(split({scan}, ';'), (piece, pos) ->
            named_struct('weakness', -{_rssi_sql("piece")}, 'pos', pos, 'piece', piece))).piece"""
    # A non-nullable result avoids parsing the scan again in the null filter that Spark adds for join keys.
    return F.expr(f"coalesce({_bssid_sql(strongest)}, '')")


def fingerprint(scan: str = "wifi_infos") -> Column:
    """Return the last reading of each access point as ``(bssid, pos, rssi)``, sorted lexicographically by BSSID."""
    return F.expr(_fingerprint_sql(scan))


def rssi_map(scan: str = "wifi_infos") -> Column:
    """Return the fingerprint as a map from BSSID to RSSI."""
    return F.expr(
        f"map_from_entries(transform({_fingerprint_sql(scan)}, kept -> (kept.bssid, kept.rssi)))"
    )


def top_wifi(scan: str = "wifi_infos", k: int = 4) -> Column:
    """Return up to ``k`` BSSIDs from the fingerprint by descending RSSI, breaking ties by scan order.

    Only the last reading of each access point is used, so the first result may differ from :func:`strongest_wifi`.
    """
    ranked = f"""
        sort_array(transform({_fingerprint_sql(scan)}, kept ->
            named_struct('weakness', -kept.rssi, 'pos', kept.pos, 'bssid', kept.bssid)))"""
    return F.expr(f"slice({ranked}, 1, {k}).bssid")
