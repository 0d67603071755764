"""A URL filter that learns which parts of a site to block, using only built-in Spark functions.

Each host's paths form a tree of segments. Numbers and hex IDs are normalised to the wildcards ``{n}`` and ``{id}``.
The tree is then generalised top-down, one level at a time:

- Many rare segments under the same parent, such as article slugs, collapse into ``*``.
- Branches whose labels are statistically indistinguishable from those of their most-labelled sibling are clustered
  with it as ``~sibling``. The most-labelled remaining branch leads the next cluster, until no branches remain.

Every step is an aggregation or a join that Spark can split, so no task has to process an entire host. Only the
distinct label counts of a parent's branches are collected into a single row.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import PassthroughColumns
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HEX_ID = (
    r"(?<=/)(?=[a-fA-F-]*[0-9])(?=[0-9-]*[a-fA-F])[0-9a-fA-F-]{8,}+(?![0-9A-Za-z])"
)
_COUNT_COLUMNS = ["pages", "labelled", "bad"]


@dataclass(frozen=True)
class Rule:
    """A static ``allow`` or ``block`` rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for merging branches and blocking templates."""

    rare_pages: int = 2
    """Maximum page count for a segment to be considered rare."""
    min_fanout: int = 10
    """Minimum number of rare siblings required to collapse them into a wildcard."""
    min_labels: int = 3
    """Minimum number of labels required to compare a branch with its siblings."""
    max_z: float = 1.96
    """Branches merge if their bad-page rates differ by at most this many standard errors."""
    levels: int = 8
    """Maximum tree depth. The last segment holds the remainder of the path."""
    prior: float = 0.1
    """Prior bad-page rate for an unknown host."""
    strength: float = 2.0
    """Weight of the prior, as a pseudo-count of labels."""
    max_purity: float = 0.7
    """A template is blocked if its estimated bad-page rate exceeds this threshold."""


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``, or an empty string."""
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return F.coalesce(host, F.lit(""))


def extract_path(url: Column | str) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or an empty string if there is none."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule listed."""
    candidates = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each page by ``url``, adding ``host``, ``path``, ``template``, ``purity``, ``rule`` and ``verdict``.

    ``is_bad`` is the page's label, or null if unlabelled. A matching rule overrides the label. ``purity`` is the
    template's bad-page rate, smoothed towards the host's rate, which is in turn smoothed towards a prior. The verdict
    comes from the matching rule, if any. Otherwise it is ``block`` above ``settings.max_purity``, else ``allow``.

    A null URL, or one without ``://``, gets an empty host and path and is classified like any other. Duplicate rows
    are each counted and classified. Empty input returns no rows. Other columns are passed through unless an output
    column overwrites them.
    """
    passthrough = PassthroughColumns(pages.columns)
    parsed = pages.select(
        *passthrough.hidden(),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        is_bad.alias("label"),
    ).withColumns(
        {
            "shape": F.regexp_replace(
                F.regexp_replace("path", _HEX_ID, "{id}"), "[0-9]+", "{n}"
            ),
            "fitting": match_rule(F.col("host"), F.col("path"), rules),
        }
    )
    label = F.coalesce(F.col("fitting.verdict") == "block", F.col("label"))
    counts = (
        F.count("*").alias("pages"),
        F.count(label).alias("labelled"),
        F.count_if(label).alias("bad"),
    )
    templates = _with_purity(
        _with_templates(parsed.groupBy("host", "shape").agg(*counts), settings),
        settings,
    )

    learned_verdict = F.when(F.col("purity") > settings.max_purity, "block").otherwise(
        "allow"
    )
    classified = skew_aware_join(parsed, templates, ["host", "shape"]).withColumns(
        {
            "rule": F.col("fitting.name"),
            "verdict": F.coalesce("fitting.verdict", learned_verdict),
        }
    )
    return passthrough.restore(
        classified, "host", "path", "rule", "verdict", "template", "purity"
    )


def _with_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add a ``template`` for each ``host`` and normalised path (``shape``), built one segment per level."""
    segments = F.slice(F.split("shape", "/", settings.levels + 1), 2, settings.levels)
    shapes = materialize(shapes.withColumn("template", F.lit("")))
    for level in range(shapes.agg(F.max(F.size(segments))).first()[0] or 0):
        shapes = shapes.withColumn("segment", F.get(segments, level))
        active = shapes.filter(F.col("segment").isNotNull())
        finished = shapes.filter(F.col("segment").isNull())
        extended = skew_aware_join(
            active, _assign_branches(active, settings), ["host", "template", "segment"]
        )
        extended = extended.withColumn(
            "template", F.concat_ws("/", "template", "branch")
        ).drop("branch")
        shapes = materialize(extended.unionByName(finished).drop("segment"))
    return shapes


def _assign_branches(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each ``segment`` under a ``host`` and ``template`` to its ``branch``."""
    parent_keys = ["host", "template"]
    children = _summed(shapes, *parent_keys, "segment").withColumn(
        "rare", F.col("pages") <= settings.rare_pages
    )

    # Branches with identical counts cluster identically, so keep one representative for each set of counts.
    branch_stats = children.groupBy(*parent_keys, "labelled", "bad", "rare").agg(
        F.max("segment").alias("segment"), F.count("*").alias("branches")
    )
    candidate = F.when(
        F.col("labelled") >= settings.min_labels,
        F.struct("labelled", "segment", "bad", "rare", "branches"),
    )
    parents = branch_stats.groupBy(*parent_keys).agg(
        F.sum("branches").alias("children"),
        (
            F.sum(F.col("branches") * F.col("rare").cast("int")) >= settings.min_fanout
        ).alias("wild"),
        F.sort_array(F.collect_list(candidate), asc=False).alias("tallies"),
    )

    def find_leader(branch: Column, leaders: Column | str = "leaders") -> Column:
        return F.get(
            F.filter(leaders, lambda leader: _is_similar(branch, leader, settings)), 0
        )["segment"]

    def add_leader_if_unmatched(leaders: Column, branch: Column) -> Column:
        return F.when(
            find_leader(branch, leaders).isNull(), F.array_append(leaders, branch)
        ).otherwise(leaders)

    def find_merge_target(branch: Column) -> Column:
        return F.when(
            (branch["branches"] > 1) | ~F.array_contains("leaders", branch),
            find_leader(branch),
        )

    ranked = F.filter("tallies", lambda branch: ~(branch["rare"] & F.col("wild")))
    parents = parents.withColumn(
        "leaders",
        F.aggregate(ranked, F.slice("tallies", 1, 0), add_leader_if_unmatched),
    )
    # The first leader forms a cluster if it has any sibling; later leaders only if a sibling merges with them.
    first_leader = F.when(F.col("children") > 1, F.get("leaders", 0)["segment"])
    clusters = F.array_compact(
        F.array_union(F.array(first_leader), F.transform(ranked, find_merge_target))
    )
    parents = parents.select(*parent_keys, "wild", "leaders", clusters.alias("groups"))

    assigned = skew_aware_join(children, parents, parent_keys).withColumn(
        "leader", find_leader(F.struct("labelled", "bad"))
    )
    branch = (
        F.when(F.col("rare") & F.col("wild"), "*")
        .when(
            F.array_contains("groups", F.col("leader")), F.concat(F.lit("~"), "leader")
        )
        .otherwise(F.col("segment"))
    )
    return assigned.select(*parent_keys, "segment", branch.alias("branch"))


def _is_similar(branch: Column, leader: Column, settings: TreeSettings) -> Column:
    """Check that a branch has enough labels and matches the leader under a pooled two-proportion z-test."""
    n_branch = branch["labelled"]
    n_leader = leader["labelled"]
    pooled_rate = F.try_divide(branch["bad"] + leader["bad"], n_branch + n_leader)
    std_error = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * F.try_divide(n_branch + n_leader, n_branch.cast("double") * n_leader)
    )
    rate_diff = F.abs(
        F.try_divide(branch["bad"], n_branch) - F.try_divide(leader["bad"], n_leader)
    )
    return (n_branch >= settings.min_labels) & (rate_diff <= settings.max_z * std_error)


def _with_purity(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    def smoothed_rate(prior: Column | float) -> Column:
        return (F.col("bad") + settings.strength * prior) / (
            F.col("labelled") + settings.strength
        )

    hosts = _summed(shapes, "host").select(
        "host", smoothed_rate(settings.prior).alias("host_purity")
    )
    templates = skew_aware_join(_summed(shapes, "host", "template"), hosts, "host")
    templates = templates.select(
        "host", "template", smoothed_rate(F.col("host_purity")).alias("purity")
    )
    return skew_aware_join(
        shapes.select("host", "shape", "template"), templates, ["host", "template"]
    )


def _summed(shapes: DataFrame, *keys: str) -> DataFrame:
    return shapes.groupBy(*keys).agg(
        *(F.sum(col_name).alias(col_name) for col_name in _COUNT_COLUMNS)
    )
