"""Scenario documents: XML shredded into dialogue edges, skills and behaviours.

Each sim's scenario is one XML document. ``mapInPandas`` parses the documents
on the executors with the standard library parser, one Arrow batch at a time,
and emits one row per edge (a tag with an ``id`` starting ``source-`` and a
``ref`` to its target, inside the source ``element``). A document that does not
parse yields a single row carrying the error instead, which feeds the
quarantine; one without edges yields a row with its sim alone, so it still counts as
parsed. The edge table is bounded by the document catalogue (one document
per sim), so joins against it broadcast.
"""

from __future__ import annotations

import threading
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.functions.columns import pct
from learnlytics.operators.catalog import map_simid, sim_catalog
from learnlytics.operators.cohort import first_last_attempts
from learnlytics.operators.frames import zero_fill
from learnlytics.scope import Scope
from learnlytics.session import work_dir
from learnlytics.sources.lake import Tables

SKILL_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("skillid", T.LongType()),
            T.StructField("skillname", T.StringType()),
            T.StructField("skillscore", T.DoubleType()),
        ]
    )
)

SHRED_SCHEMA = T.StructType(
    [
        T.StructField("simid", T.LongType()),
        T.StructField("simname", T.StringType()),
        T.StructField("edge_ord", T.IntegerType()),
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("relationid", T.StringType()),
        T.StructField("relationtype", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("choice", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("coaching", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("feedback", T.StringType()),
        T.StructField("behaviorid", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("consequence", T.StringType()),
        T.StructField("performancebranch", T.IntegerType()),
        T.StructField("skills", SKILL_TYPE),
        T.StructField("error", T.StringType()),
    ]
)


EDGE_COLUMNS = [f.name for f in SHRED_SCHEMA.fields if f.name not in ("edge_ord", "skills", "error")]

DECISION_TYPES = {1: "Critical", 2: "Suboptimal", 3: "Optimal"}


def _int(v):
    try:
        return int(str(v).strip())
    except (TypeError, ValueError):
        return None


def _float(v):
    try:
        return float(str(v).strip())
    except (TypeError, ValueError):
        return None


def _text(node, path):
    if node is None:
        return None
    found = node.find(path)
    return None if found is None else found.text


def _sections(root) -> dict[str, str]:
    """Section names by reference: ``refId``/``name`` or ``ref``/``id`` pairs."""
    names: dict[str, str] = {}
    info = root.find("info")
    if info is None:
        return names
    for sec in info.iter("section"):
        if sec.get("refId") is not None and sec.get("name") is not None:
            names[sec.get("refId")] = sec.get("name")
        elif sec.get("ref") is not None and sec.get("id") is not None:
            names[sec.get("ref")] = sec.get("id")
    return names


def _node_section(element, names: dict[str, str]):
    sec = element.find("dialog/sections/section")
    if sec is None:
        return None
    ref = sec.get("refId")
    if ref is not None:
        return names.get(ref, sec.text)
    return sec.text


def parse_scenario(simid: int, xml: str) -> list[dict]:
    """One dict per edge of a scenario document (see module docstring)."""
    root = ET.fromstring(xml)
    simname = _text(root, "info/description/name")
    if simname is None:
        simname = _text(root, "info/description/simulation/name")
    simname = simname.strip() if simname is not None else None
    names = _sections(root)
    elements = {}
    for el in root.iter("element"):
        if el.get("id") is not None:
            elements.setdefault(el.get("id"), el)
    rows = []
    order = 0
    for el in root.iter("element"):
        src_id = el.get("id")
        branch = 1 if el.find("adaptivity/triggers/performancebranch") is not None else 0
        for tag in el.iter():
            eid = tag.get("id")
            ref = tag.get("ref")
            if tag is el or eid is None or ref is None or not eid.startswith("source-"):
                continue
            target = elements.get(ref)
            behavior = tag.find("behavior")
            skills = [
                {
                    "skillid": _int(s.get("refId")),
                    "skillname": s.get("label").strip() if s.get("label") is not None else None,
                    "skillscore": _float(s.get("value")),
                }
                for s in tag.findall("skill/score")
            ]
            order += 1
            rows.append(
                {
                    "simid": simid,
                    "simname": simname,
                    "edge_ord": order,
                    "src": _int(src_id),
                    "dst": _int(ref),
                    "relationid": f"{src_id}-{ref}",
                    "relationtype": _int(tag.get("type")),
                    "x": _float(target.get("x")) if target is not None else None,
                    "y": _float(target.get("y")) if target is not None else None,
                    "choice": _text(target, "dialog/statement"),
                    "result": _text(target, "dialog/response"),
                    "coaching": _text(target, "dialog/coach"),
                    "section": _node_section(target, names) if target is not None else None,
                    "feedback": _text(tag, "coach"),
                    "behaviorid": behavior.get("refId") if behavior is not None else None,
                    "behavior": behavior.text if behavior is not None else None,
                    "consequence": _text(tag, "consequence"),
                    "performancebranch": branch,
                    "skills": skills,
                    "error": None,
                }
            )
    return rows


def _shred_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in SHRED_SCHEMA.fields]
    blank = dict.fromkeys(cols)
    for batch in batches:
        out = []
        for simid, xml in zip(batch["simid"], batch["xml"]):
            try:
                out.extend(parse_scenario(int(simid), xml) or [blank | {"simid": int(simid)}])
            except (ET.ParseError, TypeError) as exc:  # broken or missing XML
                out.append(blank | {"simid": int(simid), "error": f"{type(exc).__name__}: {exc}"})
        frame = pd.DataFrame(out, columns=cols)
        for c in ("edge_ord", "relationtype", "performancebranch"):
            frame[c] = frame[c].astype("Int32")
        for c in ("simid", "src", "dst"):
            frame[c] = frame[c].astype("Int64")
        yield frame


def shred_documents(docs: DataFrame) -> DataFrame:
    """Parsed edge rows, one error row per unparseable document, one empty row per document without edges."""
    return docs.select(F.col("simid").cast("bigint"), "xml").mapInPandas(_shred_batches, SHRED_SCHEMA)


class Scenario:
    """Shredded scenario documents of a lake, shared by the decision operators."""

    def __init__(self, t: Tables, parsed: DataFrame | None = None):
        self.t = t
        if parsed is None:
            # One parse per report: the graph operators revisit the edges many
            # times (one job per search wave), so the small parsed table is
            # written to the shared checkpoint folder once.
            work_dir(t.spark)
            parsed = shred_documents(t.raw("scenario_docs")).checkpoint()
        self.parsed = parsed
        self._shared: dict[str, DataFrame] = {}
        self._lock = threading.RLock()

    def shared(self, name: str, build) -> DataFrame:
        """A graph-derived frame computed once per scenario set and stored in the checkpoint folder.

        Graph frames are bounded by the scenario documents (not by learner
        activity); storing each once keeps later operators from re-running
        the self-joins behind it.
        """
        with self._lock:
            if name not in self._shared:
                work_dir(self.parsed.sparkSession)
                self._shared[name] = build().checkpoint()
            return self._shared[name]

    @property
    def edges(self) -> DataFrame:
        edges = self.parsed.filter(F.col("edge_ord").isNotNull())
        # Edges are bounded by the scenario documents, a catalogue table.
        return self.t.small(edges) if self.t is not None else edges

    @property
    def quarantine(self) -> DataFrame:
        return self.parsed.filter(F.col("error").isNotNull()).select("simid", "error")

    @property
    def parsed_sims(self) -> DataFrame:
        return self.parsed.filter(F.col("error").isNull()).select("simid").distinct()


def shred_scenario_docs(sc: Scenario) -> DataFrame:
    return sc.edges.select(*EDGE_COLUMNS)


def scenario_edge_skills(sc: Scenario) -> DataFrame:
    """One row per edge and skill score, document order; edges without scores keep one null row."""
    return sc.edges.select("simid", "relationid", "edge_ord", F.posexplode_outer("skills").alias("pos", "s")).select(
        "simid", "relationid", F.col("s.skillid").alias("skillid"), F.col("s.skillname").alias("skillname"),
        F.col("s.skillscore").alias("skillscore"),
    )


def decision_type(relationtype) -> F.Column:
    out = F.lit(None).cast("string")
    for k in sorted(DECISION_TYPES, reverse=True):
        out = F.when(relationtype == k, F.lit(DECISION_TYPES[k])).otherwise(out)
    return out


def dialogue_edges(sc: Scenario) -> DataFrame:
    """Distinct typed edges; decision_node marks sources of a Critical/Suboptimal/Optimal edge."""
    e = sc.edges.filter(F.col("src").isNotNull()).select("simid", "src", "dst", "relationtype").distinct()
    deciders = (
        e.filter(F.col("relationtype").between(1, 3)).select("simid", "src").distinct().withColumn("decision_node", F.lit(1))
    )
    out = e.join(deciders, ["simid", "src"], "left")
    return out.select(
        "simid",
        "src",
        "dst",
        F.concat_ws("-", F.col("src").cast("string"), F.col("dst").cast("string")).alias("relationid"),
        "relationtype",
        decision_type(F.col("relationtype")).alias("decisiontype"),
        F.coalesce(F.col("decision_node"), F.lit(0)).cast("int").alias("decision_node"),
    )


def clean_dialogue_log(t: Tables, sc: Scenario) -> DataFrame:
    """Decision rows once per id, flagged against the sim's parsed scenario document."""
    log = t.raw("user_dialogue_log")
    rtype = "relationType" if "relationType" in log.columns else "relationtype"
    rows = log.select(
        "id", "logid", "simid", "userid", "relationid", F.col(rtype).cast("int").alias("relationtype"), "end"
    ).dropDuplicates(["id"])
    known = sc.edges.select(
        "simid", "relationid", F.col("relationtype").alias("doc_relationtype"), F.lit(1).alias("_known")
    ).dropDuplicates(["simid", "relationid"])
    parsed = sc.parsed_sims.withColumn("has_doc", F.lit(1))
    out = rows.join(known, ["simid", "relationid"], "left").join(t.small(parsed), "simid", "left")
    known_edge = (
        F.when(F.col("has_doc").isNull(), F.lit(None)).when(F.col("_known") == 1, F.lit(1)).otherwise(F.lit(0))
    )
    return out.select(
        "id",
        "logid",
        "simid",
        "userid",
        "relationid",
        "relationtype",
        "end",
        known_edge.cast("int").alias("known_edge"),
        "doc_relationtype",
    )


def behavior_counts(t: Tables, scope: Scope, sc: Scenario) -> DataFrame:
    """Distinct learners per scripted behaviour, decision type and consequence (first and last attempts)."""
    fl = first_last_attempts(t, scope).select("logid", "userid")
    # Only distinct learners are counted, so repeated landings need no de-duplication pass.
    log = t.raw("user_dialogue_log").select("logid", map_simid(F.col("simid"), scope).alias("simid"), "relationid")
    edges = t.small(sc.edges.select("simid", "relationid", "behaviorid", "behavior", "relationtype", "consequence"))
    # The broadcast edges drop rows before the log is shuffled to meet the attempts.
    matched = log.join(edges, ["simid", "relationid"]).join(fl, "logid")
    totals = matched.select("simid", "userid").distinct().groupBy("simid").agg(F.count(F.lit(1)).alias("total"))
    keys = ["simid", "behaviorid", "behavior", "relationtype", "consequence"]
    with_b = matched.filter(F.col("behavior").isNotNull())
    facts = with_b.select(*keys, "userid").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    spine = edges.filter(F.col("behavior").isNotNull()).select(*keys).distinct()
    spine = spine.join(t.small(sim_catalog(t, scope).select("simid", "simname")), "simid")
    # Behaviour ids and consequences may be null, and null matches null here.
    counted = facts.select(*[F.col(k).alias(f"of_{k}") for k in keys], "n")
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys))
    out = spine.join(counted, same, "left")
    out = out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    out = zero_fill(out, totals, ("simid",), ("total",))
    return out.select(
        "simid",
        "simname",
        "behaviorid",
        "behavior",
        "relationtype",
        decision_type(F.col("relationtype")).alias("decisiontype"),
        "consequence",
        "n",
        "total",
        pct("n", "total").alias("pct"),
    )

