"""Parsed page tables: usable current captures of one page kind, parsed once.

Each loader filters the capture table by the page kind's URL pattern (the
prefix test is pushed into the Parquet scan), picks the current capture of
every URL, and parses only the usable ones with that kind's extractor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.extract import parse_pages
from ..profiles import HOSTS, Hosts
from ..sources.captures import usable

# Bits of the map of wanted captures: 8 MB at most.
MAP_BITS = 1 << 26


def _current_ids(captures: DataFrame, only_urls: DataFrame | None) -> DataFrame:
    """url and page_id of each current capture.

    It is chosen without reading bodies; usability is tested on the body scan,
    so a URL whose current capture failed drops out there.
    """
    keys = captures.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("c")).select(
        "url", F.col("c.page_id").alias("page_id")
    )
    if only_urls is not None:
        keys = keys.join(only_urls.select("url").distinct(), "url", "left_semi")
    return keys


def current_usable(
    captures: DataFrame, only_urls: DataFrame | None = None, columns: tuple[str, ...] = ()
) -> DataFrame:
    """Usable current captures with body: ``url, page_id, fetched_at, html, *columns``.

    ``only_urls`` (a DataFrame with a ``url`` column) limits the result to
    those URLs. The limit is applied to the narrow current-capture keys, so
    the body scan is joined on ``page_id`` only and stays evenly spread.
    """
    keys = _current_ids(captures, only_urls)
    return _bodies(captures, keys, columns).dropDuplicates(["page_id"])


def _bodies(captures: DataFrame, keys: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Usable captures with a page_id in ``keys``, replayed rows included."""
    bodies = captures.where(usable()).select("page_id", "url", "fetched_at", "html", *columns)
    return bodies.join(keys.select("page_id"), "page_id", "left_semi")


def _likely(captures: DataFrame, keys: DataFrame) -> DataFrame:
    """``captures`` with a page_id in ``keys``, and a few others, without a shuffle of ``captures``.

    A bit for the hash of each wanted page_id is set in a map that is sent to
    all tasks. The more of its bits are set, the more other captures pass.
    """
    bit = F.pmod(F.xxhash64("page_id"), F.lit(MAP_BITS))
    # Bits are shuffled before they are put into parts: every task could otherwise send all parts of the map.
    bits = keys.select(bit.alias("bit")).withColumn("part", F.bitmap_bucket_number("bit")).repartition("part")
    wanted = bits.groupBy("part").agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2.0), place % 8)), F.lit(2)) == 1
    return captures.join(F.broadcast(wanted), F.bitmap_bucket_number(bit) == F.col("part")).where(is_set).drop("part", "bits")


def parsed_captures(
    captures: DataFrame, keys: DataFrame, kind: str, columns: tuple[str, ...] = (), fields: Sequence[Column] = ()
) -> DataFrame:
    """The usable captures with a page_id in ``keys``, parsed as ``kind``: ``url, page_id, fetched_at, *columns, doc``.

    ``fields``, drawn from ``doc``, take its place. Pages are picked and
    parsed where they are read; only then other and replayed rows are dropped,
    so that no page body is shuffled.
    """
    names = ("page_id", "url", "fetched_at", *columns)
    pages = parse_pages(_likely(captures.where(usable()).select(*names, "html"), keys), kind)
    return pages.select(*names, *(fields or ["doc"])).join(keys.select("page_id"), "page_id", "left_semi").dropDuplicates(["page_id"])


def parsed(
    captures: DataFrame,
    kind: str,
    only_urls: DataFrame | None = None,
    columns: tuple[str, ...] = (),
    fields: Sequence[Column] = (),
) -> DataFrame:
    """Usable current captures parsed as ``kind``: ``url, page_id, fetched_at, *columns``, and ``fields`` or ``doc``."""
    return parsed_captures(captures, _current_ids(captures, only_urls), kind, columns, fields)


def sprhub_home_pages(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    pages = snapshots.where(
        F.col("url").startswith(hosts.sprhub + "/journal/") & F.col("url").rlike(hosts.sprhub_home_pattern())
    )
    return parsed(pages, "sprhub_home")


def sprhub_updates_pages(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    pages = snapshots.where(
        F.col("url").startswith(hosts.sprhub + "/journal/") & F.col("url").rlike(hosts.sprhub_updates_pattern())
    )
    return parsed(pages, "sprhub_updates")


def sprhub_detail_pages(snapshots: DataFrame, hosts: Hosts = HOSTS, fields: Sequence[Column] = ()) -> DataFrame:
    pages = snapshots.where(
        F.col("url").startswith(hosts.sprhub + "/journal/") & F.col("url").rlike(hosts.sprhub_detail_pattern())
    )
    return parsed(pages, "sprhub_detail", fields=fields)


def listing_pages(listings: DataFrame, origin: str, kind: str) -> DataFrame:
    """Usable current listing captures of one site, with ``search_id`` and ``page_no``."""
    pages = listings.where(F.col("url").startswith(origin + "/"))
    return parsed(pages, kind, columns=("search_id", "page_no"))


def scidirect_detail_pages(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    pages = snapshots.where(F.col("url").startswith(hosts.scidirect_detail_prefix()))
    return parsed(pages, "scidirect_detail")


def bdpress_home_pages(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    pages = snapshots.where(F.col("url").startswith(hosts.bdpress_home_prefix()))
    return parsed(pages, "bdpress_home")
