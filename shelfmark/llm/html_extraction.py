"""Extract the main text of web pages using per-host template inference.

Scoring a page in isolation is unreliable, e.g. when its comments are longer than its article.
Since pages on a host share templates, each page votes for the DOM path of its best container, and
the winning paths are used for the whole host. Sections whose text repeats across different
articles are removed as boilerplate.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    xxhash64,
)

from shelfmark.llm.batches import text_bytes, unique_column_name, with_computed_columns
from shelfmark.llm.html_pages import Element, Page, parse_page
from shelfmark.operators.lookups import Lookup

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
# Fraction of a container's score that propagates to its parent.
_PARENT_SCORE_DECAY = 0.5
_ARTICLE_BONUS = 1.5
_TITLE_BONUS = 2.0
# A section is boilerplate if it averages at least this many distinct articles per distinct section text.
_ARTICLES_PER_WORDING = 4


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return nullif(regexp_extract(lower(url), _HOST, 1), lit(""))


def extract_main_text(
    pages: DataFrame, min_share: float = 0.1, min_votes: int = 2
) -> DataFrame:
    """Add the main ``text`` and its ``content_path`` to ``pages`` (``url``, ``html``).

    A path wins if it gets at least ``min_votes`` votes from at least ``min_share`` of the host's
    pages. Winners are ranked by votes, then by path, and each page uses the highest-ranked one it
    contains. Pages with no winning path or no host fall back to their own best container (the first
    on a tie). Paths ignore digits in class names; voting also decides between containers that differ
    only in those digits.

    Pages are never truncated. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined with newlines. Null or empty HTML yields empty text. Duplicate
    rows each vote and are all returned. Empty input yields an empty result.
    """
    temp_col = unique_column_name(pages, "template")
    templates = Lookup.store(infer_host_templates(pages, min_share, min_votes)).renamed(
        template=temp_col
    )
    joined = templates.attach(
        pages, {"host": extract_host(col("url"))}, spread_by=xxhash64("url")
    )
    inputs = [text_bytes("html"), col(temp_col)]
    return with_computed_columns(
        joined, inputs, "text string, content_path string", lambda: _extract_text_batch
    ).drop(temp_col)


def infer_host_templates(
    pages: DataFrame, min_share: float, min_votes: int
) -> DataFrame:
    """Infer a ``template`` per ``host``: ranked content paths (``winners``) and boilerplate paths (``repeated``).

    Paths must occur on at least ``min_share`` of a host's pages, which bounds a template to the size of a few pages.
    """
    host_pages = pages.select(extract_host(col("url")).alias("host"), "html").filter(
        "host IS NOT NULL"
    )
    schema = "article bigint, marks array<struct<path: string, wording: bigint>>"
    page_votes = with_computed_columns(
        host_pages, [text_bytes("html")], schema, lambda: _collect_path_votes
    )
    path_stats = (
        page_votes.select("host", "article", inline("marks"))
        .groupBy("host", "path", col("wording").isNull().alias("is_vote"))
        .agg(
            count("*").alias("votes"),
            approx_count_distinct("article", 0.1).alias("articles"),
            approx_count_distinct("wording", 0.1).alias("wordings"),
        )
        .filter(
            f"votes >= {min_votes} AND (is_vote OR articles >= {_ARTICLES_PER_WORDING} * wordings)"
        )
    )
    page_counts = Lookup.store(
        host_pages.groupBy("host").agg(count("*").alias("pages"))
    )
    frequent = page_counts.join(path_stats, ["host"], spread_by=["path"]).filter(
        col("votes") >= min_share * col("pages")
    )
    winners = expr(
        "array_sort(collect_list(struct(-votes AS behind, path)) FILTER (WHERE is_vote)).path"
    )
    repeated = expr("collect_list(path) FILTER (WHERE NOT is_vote)")
    return frequent.groupBy("host").agg(
        struct(winners.alias("winners"), repeated.alias("repeated")).alias("template")
    )


def _collect_path_votes(sources: list[bytes]) -> tuple[list, list]:
    """Return each page's article hash and entries: (path, None) per vote and (path, text hash) per named section."""
    article_hashes, path_entries = [], []
    for source in sources:
        page = parse_page(source.decode(errors="replace"))
        best = _find_best_container(page, _score_containers(page))
        blocks = _get_content_blocks(page, [best]) if best else []
        sections: dict[Element, Element | None] = {}
        for element in page.elements:
            is_section = element.has_class and not element.is_heading
            sections[element] = (
                None
                if element is best
                else element if is_section else sections.get(element.parent)
            )
        article_hash, section_hashes = 0, defaultdict(int)
        for owner, text in blocks:
            article_hash = crc32(text.encode(), article_hash)
            if section := sections[owner]:
                section_hashes[section.path_text] = crc32(
                    text.encode(), section_hashes[section.path_text]
                )
        article_hashes.append(article_hash)
        votes = dict.fromkeys([best.path_text, best.numbered_path] if best else [])
        path_entries.append([*votes.items(), *section_hashes.items()])
    return article_hashes, path_entries


def _extract_text_batch(sources: list[bytes], templates: pa.Array) -> tuple[list, list]:
    texts, paths = [], []
    for source, template in zip(sources, templates.to_pylist(), strict=True):
        page = parse_page(source.decode(errors="replace"))
        content_paths, boilerplate_paths = (
            (template["winners"], set(template["repeated"]))
            if template
            else ([], set())
        )
        containers = _select_containers(page, content_paths)
        texts.append(
            "\n".join(
                text
                for _, text in _get_content_blocks(page, containers, boilerplate_paths)
            )
        )
        paths.append(containers[0].path_text if containers else None)
    return texts, paths


def _score_containers(page: Page) -> dict[Element, float]:
    """Score non-boilerplate containers by non-link text length, discounted by nesting depth."""
    text_scores: dict[Element, float] = defaultdict(float)
    for owner, text in page.blocks:
        text_scores[owner] += len(text) * max(1 - owner.link_chars / owner.chars, 0.01)
    titled, scores = set(), {}
    for element in reversed(page.elements):
        if element.is_furniture:
            continue
        if element.is_container:
            bonus = (_ARTICLE_BONUS if element.looks_like_article else 1) * (
                _TITLE_BONUS if element in titled else 1
            )
            scores[element] = text_scores[element] * bonus
        elif element.has_title:
            titled.add(element.parent)
        text_scores[element.parent] += text_scores[element] * (
            _PARENT_SCORE_DECAY if element.is_container else 1
        )
    return dict(reversed(scores.items()))


def _find_best_container(page: Page, scores: dict[Element, float]) -> Element | None:
    """Return the top-scoring container, expanded to its enclosing article or an ancestor that adds its title."""
    best = max(scores, key=scores.get)
    if not scores[best]:
        return None
    title_chars = sum(
        element.chars
        for element in page.elements
        if element.tag == "h1" and not element.is_furniture
    )
    ancestor = best
    while best.tag != "article" and (ancestor := ancestor.parent):
        adds_title = (
            ancestor.has_title
            and not best.has_title
            and ancestor.chars - title_chars <= 1.1 * best.chars
        )
        if ancestor.tag == "article" or ancestor.is_container and adds_title:
            best = ancestor
    return best


def _select_containers(page: Page, content_paths: Sequence[str]) -> list[Element]:
    scores = _score_containers(page)
    for path in content_paths:
        if matches := [
            container for container in scores if container.path_text == path
        ]:
            best = max(
                matches,
                key=lambda container: (
                    container.numbered_path in content_paths,
                    scores[container],
                ),
            )
            # Containers sharing a class are sections of one article. Containers without a class may be unrelated.
            return (
                [section for section in matches if section.numbers == best.numbers]
                if best.has_class
                else [best]
            )
    best = _find_best_container(page, scores)
    return [best] if best else []


def _get_content_blocks(
    page: Page, containers: Sequence[Element], boilerplate_paths: Collection[str] = ()
) -> list[tuple[Element, str]]:
    """Return the containers' non-boilerplate blocks whose nearest named section is not in ``boilerplate_paths``."""
    included = dict.fromkeys(containers, True)
    for element in page.elements:
        if (
            element.parent in included
            and element not in included
            and not element.is_furniture
        ):
            is_section = element.has_class and not element.is_heading
            included[element] = (
                element.path_text not in boilerplate_paths
                if is_section
                else included[element.parent]
            )
    return [(owner, text) for owner, text in page.blocks if included.get(owner)]
