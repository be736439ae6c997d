"""URL filter: rules first, then per-host templates of paths judged by their labelled purity."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesatlas.llm.shared import written


def host_of(url: Column) -> Column:
    """The host between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host with path) that fits a host or a parent domain and the start of the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def steps_of(path: Column) -> Column:
    """The segments of a path, numbers within them as ``#``."""
    shape = F.regexp_replace(F.lower(path), r"[0-9a-f]{8,}|[0-9]+", "#")
    return F.split(F.regexp_replace(shape, "^/", ""), "/")


def with_templates(shapes: DataFrame, support: int) -> DataFrame:
    """``shapes (host, steps, n, ..)`` with their ``template``, an array that is grown segment by segment.

    Only branches that ``support`` urls or more take are grown, and only as long
    as their paths differ. A segment is variable if it has more distinct values
    than the root of the branch's number of urls. Of a variable segment only
    values with ``support`` times the usual number of urls stay, all others are
    one branch ``*``.
    """
    finished = []
    branch = ["host", "template"]
    todo = shapes.withColumn("template", F.array().cast("array<string>"))
    level = 0
    while not todo.isEmpty():
        todo = todo.withColumn("value", F.get("steps", F.lit(level)))
        values = todo.groupBy(*branch, "value").agg(F.sum("n").alias("own"), F.count("*").alias("shapes"))
        branches = values.groupBy(*branch).agg(
            F.sum("own").alias("urls"), F.sum("shapes").alias("paths"), F.count("*").alias("values"),
            F.percentile_approx("own", 0.5).alias("usual"),
        )
        stays = (F.col("values") * F.col("values") <= F.col("urls")) | (F.col("own") >= support * F.col("usual"))
        fixed = values.where(F.col("own") >= support).join(branches, branch).where(stays).select(*branch, "value", F.col("value").alias("next"))
        now = todo.join(fixed, [*branch, "value"], "left").join(branches.select(*branch, "urls", "paths"), branch)
        rest = F.array_join(F.slice("steps", level + 1, F.size("steps")), "/")
        few, alone = F.col("urls") < support, F.col("paths") == 1
        step = F.when(few, "*").when(alone, rest).otherwise(F.coalesce("next", F.lit("*")))
        now = now.withColumn("template", F.concat("template", F.array(step)))
        level += 1
        now = written(now.select(*shapes.columns, "template", (few | alone | (F.size("steps") <= level)).alias("ends")))
        finished.append(now.where("ends").drop("ends"))
        todo = now.where("not ends").drop("ends")
    out = todo
    for part in finished:
        out = out.unionByName(part)
    return out


def alike_groups(siblings: list[tuple[int, int, int]], alike: float) -> list[tuple[int, int, int, int, bool]]:
    """Siblings ``(known, good, how many)`` in groups with equal shares of good pages, as far as chance can tell.

    Returns ``(known, good, known of the group, good of the group, whether it is
    the only group)``. A group is split in two where the shares part best, while
    they are spread by ``alike`` standard deviations more than chance would
    spread them. Siblings without known pages get the counts of all.
    """
    labelled = sorted((s for s in siblings if s[0]), key=lambda s: (s[1] / s[0], s[0]))
    known, good, times = np.array(labelled, np.float64).reshape(-1, 3).T
    groups, open_ = [], [(0, len(labelled))] if labelled else []
    while open_:
        a, b = open_.pop()
        k, g, m = known[a:b], good[a:b], times[a:b]
        upto_k, upto_g = np.cumsum(k * m), np.cumsum(g * m)
        all_k, all_g = upto_k[-1], upto_g[-1]
        share, free = all_g / all_k, m.sum() - 1
        spread = (m * (g - k * share) ** 2 / k).sum()
        if b - a == 1 or spread <= share * (1 - share) * (free + alike * np.sqrt(2 * free)):
            groups.append((a, b, int(all_k), int(all_g)))
            continue
        k, g = upto_k[:-1], upto_g[:-1]
        cut = a + 1 + int(np.argmax(g**2 / k + (all_g - g) ** 2 / (all_k - k)))
        open_ += [(a, cut), (cut, b)]
    single = len(groups) <= 1
    out = [(*labelled[i][:2], k, g, single) for a, b, k, g in groups for i in range(a, b)]
    if len(labelled) < len(siblings):
        out.append((0, 0, int((known * times).sum()), int((good * times).sum()), single))
    return out


def pooled(templates: DataFrame, alike: float) -> DataFrame:
    """``templates (host, template, known, good)`` with the counts ``all_known`` and ``all_good`` of those like them.

    From the deepest segment up, siblings with like shares of good pages are
    merged. Where all siblings are alike, they go on as their parent and are
    compared with its siblings.
    """
    group = "array<struct<known:long,good:long,all_known:long,all_good:long,single:boolean>>"
    grouped = F.udf(lambda siblings: alike_groups([tuple(s) for s in siblings], alike), group)
    depth = templates.agg(F.max(F.size("template"))).first()[0] or 0
    out = templates.withColumns({"node": F.col("template"), "all_known": F.col("known"), "all_good": F.col("good")})
    for level in range(depth, 0, -1):
        nodes = out.where(F.size("node") == level).groupBy("host", "node").agg(F.sum("known").alias("known"), F.sum("good").alias("good"))
        nodes = nodes.withColumn("parent", F.slice("node", 1, level - 1))
        kinds = nodes.groupBy("host", "parent", "known", "good").agg(F.count("*").alias("times"))
        kinds = kinds.groupBy("host", "parent").agg(F.collect_list(F.struct("known", "good", "times")).alias("siblings"))
        found = kinds.select("host", "parent", F.inline(grouped("siblings")))
        found = nodes.join(found, ["host", "parent", "known", "good"]).select(
            "host", "node", F.when(F.col("single"), F.col("parent")).alias("up"), F.col("all_known").alias("k"), F.col("all_good").alias("g")
        )
        out = written(out.join(found, ["host", "node"], "left").select(
            "host", "template", "known", "good", F.when(F.col("k").isNull(), F.col("node")).otherwise(F.col("up")).alias("node"),
            F.coalesce("k", "all_known").alias("all_known"), F.coalesce("g", "all_good").alias("all_good"),
        ))
    return out


def judge_urls(
    pages: DataFrame, rules: dict[str, str], labels: DataFrame, support: int = 20, strength: float = 20.0,
    purity: float = 0.5, alike: float = 2.0, id_column: str = "page_id", url_column: str = "url",
) -> DataFrame:
    """``(id, host, path, rule, verdict, template, good_share)`` of every url.

    ``rules`` map a host with a path, such as ``example.com/ads/``, to
    ``allow`` or ``block``. They fit subdomains too, and the longest that fits
    decides. Other urls are judged by templates:

    1. Each host has a tree of path segments, as deep as ``support`` urls go.
       Numbers are wildcards (``#``), and so are segments with many distinct
       values and those that fewer than ``support`` urls share (``*``).
    2. ``labels (id, good)`` tell of some pages whether they are good (1 or 0).
       At every level, from the deepest up, branches below the same parent are
       merged if their shares of good pages differ by no more than ``alike``
       standard deviations beyond chance: they share their counts.
    3. A template is rejected if its share of good pages is below ``purity``,
       smoothed towards the share of all labelled pages by ``strength`` pages.

    Null urls and those without ``://`` have an empty host and path, and share
    one template. Rows with equal ids share their label; equal urls get equal
    verdicts. Other columns are ignored.
    """
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    urls = urls.select("id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("steps", steps_of(F.col("path")))
    urls = written(urls)
    known = labels.where("good is not null").groupBy("id").agg(F.min("good").alias("good"))
    shapes = urls.join(known, "id", "left").groupBy("host", "steps")
    shapes = written(shapes.agg(F.count("*").alias("n"), F.count("good").alias("known"), F.sum("good").alias("good")).fillna(0, ["good"]))
    overall = shapes.agg(F.sum("known"), F.sum("good")).first()
    prior = (overall[1] + 1) / (overall[0] + 1) if overall[0] else 1.0

    shapes = with_templates(shapes, support)
    templates = written(shapes.groupBy("host", "template").agg(F.sum("known").alias("known"), F.sum("good").alias("good")))
    templates = pooled(templates, alike)
    smoothed = ((F.col("all_good") + strength * prior) / (F.col("all_known") + strength)).alias("good_share")
    judged = shapes.join(templates.select("host", "template", smoothed), ["host", "template"])
    judged = judged.select("host", "steps", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "good_share")

    chosen = F.create_map(*(F.lit(x) for rule in rules.items() for x in rule)) if rules else F.lit(None)
    by_rule = F.element_at(chosen, F.col("rule")) if rules else F.lit(None).cast("string")
    verdict = F.coalesce(by_rule, F.when(F.col("good_share") < purity, "block").otherwise("allow")).alias("verdict")
    return urls.join(judged, ["host", "steps"], "left").select(
        F.col("id").alias(id_column), "host", "path", "rule", verdict, "template", "good_share"
    )
