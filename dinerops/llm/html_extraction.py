"""Extracts the main text of web pages by a consensus of all pages of a host.

1. Each page scores its containers by the text that they hold outside links.  From the best
   one it goes up to the container of the whole article, as title, lead and body can lie
   side by side, and votes for that, named by the tags and classes down to it.
2. The votes of each host are counted.
3. Every page is read again, and gives the blocks inside its host's winning container
   without menus, adverts and the like in it.  A page that lacks this container uses its own
   best one.

Null and empty pages, and pages of nothing but surroundings, give an empty text.  Pages
without a valid address vote together.  Of equal votes the first path in order wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerops.llm.html_text import Block, page_blocks
from dinerops.sources.staging import stage

SMALL = 100_000  # hosts up to which the winning paths are sent to every task


def _inside(path: str, frame: str) -> bool:
    return path == frame or path.startswith(frame + "/")


def _whole(best: str, texts: list[str]) -> str:
    """The container of the whole article of which `best` holds a part; `texts` are the paths of all text.

    This is the enclosing article, or main if there is none or text lies right beside it.
    Pages without these give what holds all text in the same part of the body.
    """
    above = [best]
    while above[-1]:
        above.append(above[-1].rpartition("/")[0])
    tags = [p.rpartition("/")[2].partition(".")[0] for p in above]
    article, main = (above[tags.index(t)] if t in tags else None for t in ("article", "main"))
    if main and (not article or main in texts):
        return main
    if article:
        return article
    frames = [p for p, t in zip(above, tags) if t not in ("", "html", "body")]
    if not frames:
        return best
    top = frames[-1]
    around = top.rpartition("/")[0]
    if top.rpartition("/")[2].partition(".")[0] == "table" and around in texts:
        return around
    parts = [t for t in texts if _inside(t, top)]
    return next((p for p in frames if all(_inside(t, p) for t in parts)), top)


def best_container(blocks: list[Block]) -> str | None:
    """The container of the article around the most text outside links.

    To find that text, a container around another one counts half of what the inner one holds.
    """
    scores: dict[str, float] = {}
    for block in blocks:
        if not block.around:
            value = float(len(block.text) - 2 * block.linked)
            path = block.path
            for share in (1.0, 0.5):
                scores[path] = scores.get(path, 0.0) + share * value
                path = path.rpartition("/")[0]
                if not path:
                    break
    if not scores:
        return None
    texts = [b.path for b in blocks if not b.around and 2 * b.linked < len(b.text)]
    return _whole(max(sorted(scores), key=scores.get), texts)


def extract(html: str, winner: str | None) -> str:
    """The text blocks inside the winning container, or else inside the page's own best one."""
    blocks = [b for b in page_blocks(html) if not b.around]

    def inside(path: str | None) -> list[str]:
        return [b.text for b in blocks if path is not None and _inside(b.path, path)]

    return "\n\n".join(inside(winner) or inside(best_container(blocks)))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [best_container(page_blocks(h)) if h else None for h in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["host", "path"])


def _extract(html: pa.Array, winner: pa.Array) -> pa.Array:
    return pa.array([extract(h or "", w) for h, w in zip(html.to_pylist(), winner.to_pylist())], pa.string())


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.try_parse_url(url, F.lit("HOST"))), F.lit(""))


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """The pages with ``main_text``, the text of each page's article."""
    votes = pages.select(_host(F.col(url)).alias("host"), F.col(html)).mapInArrow(_vote, "host string, path string")
    counts = votes.filter("path is not null").groupBy("host", "path").count()
    winners = stage(
        counts.groupBy("host").agg(F.min(F.struct(-F.col("count"), "path")).alias("best"))
        .select(F.col("host").alias("_host"), F.col("best.path").alias("_winner")),
        "host-paths",
    )
    if winners.count() <= SMALL:
        winners = F.broadcast(winners)
    joined = pages.join(winners, _host(F.col(url)) == F.col("_host"), "left")
    read = F.arrow_udf(_extract, "string")
    return joined.withColumn("main_text", read(html, "_winner")).drop("_host", "_winner")
