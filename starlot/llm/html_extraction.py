"""Extract the main text of web pages by inferring each host's template from equivalence classes.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003). Tokens with
matching occurrence counts on every page of a host form an equivalence class. A class belongs to the
template if it is frequent, contains markup, is consistently ordered and nests with the other classes.
The gaps between template tokens are slots, and each page votes for the element whose slots contain
its page-specific text.

Frequency is measured within a *layout*. The root layout is the host. Pages that share a tag too rare
for their layout's template form a child layout, and inference is repeated until no such tags remain.
A layout is identified by its host and these tags: ``<host>/<pages>:<role>/...``.

Occurrence vectors are never materialized; they are compared by a hash aggregated across pages. This
avoids skew: a host with a third of all pages is spread over as many tasks as any other third.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starlot.llm import batches, corpus, html_tokens
from starlot.llm.html_tokens import Outline
from starlot.llm.page_template import Template
from starlot.operators.joins import lookup_join
from starlot.scratch import staged

MIN_PAGE_SHARE = 0.2
MAX_MISMATCH_SHARE = 0.1

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"
_HTML_BATCH_BYTES = 2 << 20
_OUTLINE_COLUMNS = ("roles", "kinds", "ends", "chars")
_ROLE_COUNT_TYPE = pa.struct({"role": pa.int64(), "n": pa.int32(), "first": pa.int32()})
_OUTLINE_SCHEMA = pa.schema(
    {
        "layout": pa.string(),
        "roles": pa.list_(pa.int64()),
        **dict.fromkeys(_OUTLINE_COLUMNS[1:], pa.list_(pa.int32())),
        "tallies": pa.list_(_ROLE_COUNT_TYPE),
    }
)
_VERDICT_SCHEMA = pa.schema(
    {
        "layout": pa.string(),
        "name": pa.int64(),
        "verdict": pa.string(),
        "main_role": pa.int64(),
    }
)
_CLASSES_TYPE = "array<struct<roles array<long>, pages long, main_roles array<long>>>"


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_chars`` for each row in ``pages``.

    The text contains the article's blocks in document order, one per line, with character references
    decoded and whitespace collapsed. Template content is removed, along with anything marked up as a
    menu, header, footer, sidebar, notice, advert, form, script or comment. By default, ``templates``
    are inferred from ``pages`` with ``infer_templates``.

    Null or empty HTML produces empty text. A page with no host, or the only page of its host, has no
    template and is extracted using markup alone. Duplicate pages keep their text, null ids are
    preserved, extra columns are ignored, and empty input gives empty output.
    """
    templates = staged(infer_templates(pages)) if templates is None else templates

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array, layouts: pa.Array, classes: pa.Array) -> pa.Array:
        def extract_page(html: str, template: Template) -> bytes:
            outline, texts = html_tokens.tokenize(html)
            return "\n".join(
                texts[index] for index in template.main_texts(outline)
            ).encode()

        return pa.array(
            map(extract_page, batches.each(htmls), _iter_templates(layouts, classes)),
            pa.string(),
        )

    df = _with_layout(pages.select("page_id", "url", _host(), _html()), templates)
    df = lookup_join(df, templates.drop("host"), ["layout"])
    texts = df.select(
        "page_id", "url", extract_text("html", "layout", "classes").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def infer_templates(pages: DataFrame) -> DataFrame:
    """Infer the valid ``classes`` of (roles, pages, main_roles) for each ``host`` and ``layout``.

    A class must occur on at least two pages and on ``MIN_PAGE_SHARE`` of a layout's pages, so a
    layout adds at most five times its average page's token count to its parent's template. A class
    may mismatch on up to ``MAX_MISMATCH_SHARE`` of its pages. A child layout is included only if its
    pages agree on a main slot.
    """
    pages_with_host = pages.select(_host().alias("layout"), _html()).where(
        "layout IS NOT NULL"
    )
    outlines = pages_with_host.mapInArrow(
        _outline_pages, from_arrow_schema(_OUTLINE_SCHEMA)
    )
    outlines = staged(outlines.withColumn("page_no", F.monotonically_increasing_id()))
    layouts = outlines.groupBy("layout").agg(F.count("*").alias("layout_pages"))
    layouts = staged(layouts.withColumn("inherited", F.array().cast(_CLASSES_TYPE)))

    host = F.substring_index("layout", "/", 1)
    template_dfs = []
    is_eligible = (F.col("layout") == host) | F.exists(
        "classes", lambda x: F.size(x.main_roles) > 0
    )
    while True:
        tokens = staged(_find_recurring_tokens(outlines, layouts))
        new_classes = _filter_valid_classes(
            outlines, layouts, staged(_find_equivalence_classes(tokens))
        )
        templates = staged(
            layouts.join(new_classes.where(is_eligible), "layout", "left").selectExpr(
                "layout",
                "coalesce(concat(classes, inherited), inherited) AS classes",
                "classes IS NOT NULL AS is_new",
            )
        )
        template_dfs.append(
            templates.where("is_new").select(host.alias("host"), "layout", "classes")
        )
        rare_tags = tokens.where(
            ~F.col("is_frequent") & (F.col("kind") >= html_tokens.BLOCK)
        )
        if rare_tags.isEmpty():
            return reduce(DataFrame.unionByName, template_dfs)
        outlines, layouts = _refine_layouts(outlines, templates, rare_tags)


def _find_recurring_tokens(outlines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Find each ``role`` on at least two pages of a layout, and hash its occurrence vector."""
    tokens = (
        outlines.select("layout", "page_no", "kinds", F.inline("tallies"))
        .groupBy("layout", "role")
        .agg(
            F.count("*").alias("pages"),
            F.bit_xor(F.xxhash64("page_no", "n")).alias("vector"),
            F.sum("first").alias("order"),
            F.max(F.expr("kinds[first]")).alias("kind"),
        )
        .where("pages > 1")
    )
    joined_df = lookup_join(
        tokens, layouts.drop("inherited"), ["layout"], "inner", skewed_like=outlines
    )
    return joined_df.withColumn(
        "is_frequent", F.col("pages") >= MIN_PAGE_SHARE * F.col("layout_pages")
    )


def _find_equivalence_classes(tokens: DataFrame) -> DataFrame:
    """Find each layout's frequent classes. Text-only classes are excluded as duplicate content."""
    return (
        tokens.where("is_frequent")
        .groupBy("layout", "pages", "vector")
        .agg(
            F.sort_array(F.collect_list(F.struct("order", "role")))["role"].alias(
                "roles"
            ),
            F.bool_or(F.col("kind") != html_tokens.TEXT).alias("has_markup"),
        )
        .where("has_markup")
        .selectExpr("layout", "roles[0] AS name", "roles", "pages")
    )


def _filter_valid_classes(
    outlines: DataFrame, layouts: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return each layout's ``classes`` that match its pages and are not duplicated articles."""
    candidates = staged(
        _collect_classes_by_layout(classes, "roles", "pages").join(layouts, "layout")
    )
    joined_df = lookup_join(
        outlines.select("layout", *_OUTLINE_COLUMNS), candidates, ["layout"], "inner"
    )
    verdicts = (
        joined_df.mapInArrow(
            _evaluate_candidate_templates, from_arrow_schema(_VERDICT_SCHEMA)
        )
        .groupBy(*_VERDICT_SCHEMA.names)
        .count()
        .groupBy("layout", "name")
        .agg(
            F.expr("sum(count) FILTER (WHERE verdict = 'misfit') misfits"),
            F.expr("sum(count) FILTER (WHERE verdict = 'copy') copies"),
            F.expr(
                "collect_list((main_role, count)) FILTER (WHERE verdict = 'vote') votes"
            ),
        )
    )
    valid_classes = (
        classes.join(verdicts, ["layout", "name"], "left")
        .where(F.coalesce("misfits", F.lit(0)) <= MAX_MISMATCH_SHARE * F.col("pages"))
        .where("2 * coalesce(copies, 0) <= pages")
        .withColumn(
            "main_roles",
            F.expr("filter(votes, vote -> 2 * vote.count > pages).main_role"),
        )
    )
    return _collect_classes_by_layout(valid_classes, "roles", "pages", "main_roles")


def _collect_classes_by_layout(classes: DataFrame, *columns: str) -> DataFrame:
    return classes.groupBy("layout").agg(
        F.collect_list(F.struct(*columns)).alias("classes")
    )


def _refine_layouts(
    outlines: DataFrame, templates: DataFrame, rare_tags: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each page with ``rare_tags`` to the child layout of its most frequent rare tag.

    Return the reassigned pages and the child layouts. Inside a main slot only container tags are
    considered, because lists and quotations are part of the article.
    """
    main_roles = templates.selectExpr(
        "layout", "flatten(array_compact(classes.main_roles)) AS mains"
    )
    slots = """array_compact(transform(roles, (role, at) ->
        if(array_contains(mains, role), named_struct('start', at, 'stop', ends[at]), NULL)))"""
    tags = F.expr(
        f"""aggregate(array(), {slots}, (slots, unused) -> slots, slots -> filter(tallies, tag ->
            kinds[tag.first] >= {html_tokens.CONTAINER} OR kinds[tag.first] >= {html_tokens.BLOCK}
            AND NOT exists(slots, slot -> tag.first > slot.start AND tag.first < slot.stop)))"""
    )
    page_tags = lookup_join(outlines, main_roles, ["layout"])
    page_tags = page_tags.select(
        "layout", "page_no", F.explode(tags["role"]).alias("role")
    )
    child_layout = F.format_string("%s/%016x:%016x", "layout", "pages", "role")
    assignments = staged(
        lookup_join(
            page_tags,
            rare_tags.select("layout", "role", "pages"),
            ["layout", "role"],
            "inner",
        )
        .groupBy("layout", "page_no")
        .agg(F.max(child_layout).alias("narrower"))
    )
    reassigned_df = outlines.drop("layout").join(assignments.drop("layout"), "page_no")
    page_counts = lookup_join(
        assignments.groupBy("layout", "narrower").count(), templates, ["layout"]
    )
    layouts = page_counts.selectExpr(
        "narrower layout", "count layout_pages", "classes inherited"
    )
    return staged(reassigned_df.withColumnRenamed("narrower", "layout")), staged(
        layouts
    )


def _with_layout(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the ``layout`` matching each page's tags. Only parse pages whose host has child layouts."""
    child_templates = templates.where("layout != host")
    if child_templates.isEmpty():
        return pages.withColumn("layout", F.col("host"))

    @F.arrow_udf("string")
    def match_layouts(htmls: pa.Array, choices: pa.Array) -> pa.Array:
        return pa.array(
            map(_match_layout, batches.each(htmls), batches.each(choices)), pa.string()
        )

    choices = staged(
        child_templates.groupBy("host").agg(F.collect_list("layout").alias("choices"))
    )
    matched_layout = match_layouts(
        F.when(F.isnotnull("choices"), F.col("html")), "choices"
    )
    return lookup_join(pages, choices, ["host"]).withColumn(
        "layout", F.coalesce(matched_layout, "host")
    )


def _match_layout(html: str | None, choices: list[str] | None) -> str | None:
    """Return the matching layout whose name sorts last: most frequent tags, then most specific."""
    roles = set(html_tokens.tokenize(html or "")[0].roles)

    def has_all_tags(layout: str) -> bool:
        return all(int(tag.split(":")[1], 16) in roles for tag in layout.split("/")[1:])

    return max(filter(has_all_tags, choices or ()), default=None)


def _host() -> Column:
    host = F.regexp_extract(F.trim(F.lower(corpus.text("url"))), _HOST_PATTERN, 1)
    return F.nullif(host, F.lit("")).alias("host")


def _html() -> Column:
    return corpus.text("html").alias("html")


def _outline_pages(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_record(layout: str, html: str) -> dict:
        outline, _ = html_tokens.tokenize(html)
        first_index = {
            role: index for index, role in reversed(list(enumerate(outline.roles)))
        }
        role_counts = [
            (role, n, first_index[role]) for role, n in Counter(outline.roles).items()
        ]
        return {"layout": layout, **vars(outline), "tallies": role_counts}

    for batch in incoming:
        for row_slice in batches.slice_by_bytes(batch["html"], _HTML_BATCH_BYTES):
            records = [build_record(**page) for page in batch[row_slice].to_pylist()]
            yield pa.RecordBatch.from_pylist(records, _OUTLINE_SCHEMA)


def _evaluate_candidate_templates(
    incoming: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each page, emit one row per class mismatch, duplicated article and main slot vote."""
    for batch in incoming:
        outlines = map(
            Outline, *[batches.each(batch[name]) for name in _OUTLINE_COLUMNS]
        )
        templates = [
            _iter_templates(batch["layout"], batch[x]) for x in ("classes", "inherited")
        ]
        verdicts = []
        for layout, page, candidate, parent in zip(
            batch["layout"].to_pylist(), outlines, *templates
        ):
            verdicts += [
                (layout, name, "misfit", None) for name in candidate.misfits(page)
            ]
            verdicts += [
                (layout, name, "copy", None) for name in candidate.copies(page, parent)
            ]
            if vote := candidate.vote(page):
                verdicts.append((layout, vote[0], "vote", vote[1]))
        yield pa.RecordBatch.from_struct_array(
            pa.array(verdicts, pa.struct(_VERDICT_SCHEMA))
        )


def _iter_templates(layouts: pa.Array, classes: pa.Array) -> Iterator[Template]:
    """Yield the template for each row, cached by layout."""
    cache = {}
    for index, layout in enumerate(layouts.to_pylist()):
        if layout not in cache:
            cache[layout] = Template(classes[index].as_py())
        yield cache[layout]
