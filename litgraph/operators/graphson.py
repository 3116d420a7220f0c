"""GraphSON vertex documents: parse, flatten, check, repair, export, load.

A GraphSON export holds one JSON document per vertex:
``{"id", "outE", "inE", "label", "properties"}``.  Articles hold their
in-edges (``inE.wrote``, ``inE.present_in``); authors and keywords hold
their out-edges.  Lines are parsed once with a typed schema, so the edge lists of a
hub vertex may be of any length.  Only ids, labels and property values are
VARIANT, which keeps their JSON type: a number and a digit string can be told
apart when checking the declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import utrim
from ..session import spread
from .graph import Graph
from .ranking import by_key_for_fanout

# Export lines whose documents one task flattens and checks.
LINES_PER_TASK = 2000

EDGE_T = "struct<id:string,inV:string,outV:string,properties:map<string,variant>>"
EDGES_T = f"map<string,array<{EDGE_T}>>"
PROPS_T = "array<struct<id:variant,value:variant>>"
DOCUMENT_T = (f"struct<id:variant,label:variant,outE:{EDGES_T},inE:{EDGES_T},"
              "properties:map<string,variant>>")

VERTEX_LABELS = ("article", "author", "keyword")
EDGE_LABELS = ("wrote", "present_in")
# Declared property names: text properties, then integer edge properties.
TEXT_PROPERTIES = ("pmc", "doi", "pmid", "full_title", "publication_year", "keyword",
                   "tag", "sur_name", "first_name", "affiliation", "affiliations")
WEIGHT_PROPERTIES = ("priority", "count")

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def variant_int(c: Column) -> Column:
    """An integer from a JSON integer or a digit string, else null."""
    t = F.schema_of_variant(c)
    s = F.try_variant_get(c, "$", "string")
    return (F.when(t.isin(*INTEGER_TYPES), F.try_variant_get(c, "$", "int"))
            .when((t == "STRING") & s.rlike("^[0-9]+$"), s.try_cast("int")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line once; add ``doc`` (typed document), ``id``, ``label``, ``reason``.

    reason is null for a usable document, else 'empty', 'invalid_json' (not
    one complete JSON object) or 'missing_field' (id or label absent or not
    a string).  A line is parsed as the content of an array, which must have
    exactly one element, so joined objects are not accepted.
    """
    t = utrim("line")
    items = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit("]")), f"array<{DOCUMENT_T}>")
    # Produced by a generator so that filters on the result do not parse again.
    parsed = spread(lines).select("line_id", "file", "line",
                                  F.explode(F.array(items)).alias("_items"))
    doc = F.get("_items", 0)
    whole = F.coalesce(t.startswith("{") & (F.size("_items") == 1) & doc.isNotNull(), F.lit(False))

    def text(name: str) -> Column:
        value = doc[name]
        return F.when(F.schema_of_variant(value) == "STRING",
                      F.try_variant_get(value, "$", "string"))

    reason = (F.when(F.coalesce(t, F.lit("")) == "", F.lit("empty"))
              .when(~whole, F.lit("invalid_json"))
              .when(text("id").isNull() | text("label").isNull(), F.lit("missing_field")))
    return parsed.select("line_id", "file", "line", doc.alias("doc"), text("id").alias("id"),
                         text("label").alias("label"), reason.alias("reason"))


def corrupt_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("line_id", "file", "reason")


def standing_documents(classified: DataFrame, n_lines: int = 0) -> DataFrame:
    """One document per vertex id: the valid line with the smallest line_id.

    ``min_by`` is aggregated partially, so repeated lines of one id collapse
    on the map side.  Typed ``outE``, ``inE`` and ``properties`` follow.  With the
    number of lines, a bounded number of documents is dealt to each task.
    ``file`` and ``line`` are kept if ``classified`` has them; drop them first where
    only the parsed document is wanted, as it is then all that is shuffled.
    """
    source = [c for c in ("file", "line") if c in classified.columns]
    valid = classified.where(F.col("reason").isNull())
    best = (valid.groupBy("id")
            .agg(F.min_by(F.struct("line_id", *source, "label", "doc"), "line_id")
                 .alias("_d"))
            .select("id", "_d.*"))
    if n_lines:
        best = by_key_for_fanout(best, ["id"], n_lines, LINES_PER_TASK)
    return best.select(
        "id", "label", "line_id", *source, "doc.outE", "doc.inE",
        F.transform_values("doc.properties", lambda _, p: F.try_variant_get(p, "$", PROPS_T))
        .alias("properties"),
        F.col("doc.properties").alias("_prop_names"))


def _entries(c: str) -> Column:
    return F.aggregate(F.coalesce(F.map_values(c), F.array().cast(f"array<array<{EDGE_T}>>")),
                       F.lit(0), lambda acc, l: acc + F.greatest(F.coalesce(F.size(l), F.lit(0)),
                                                                 F.lit(0)))


def document_summary(docs: DataFrame) -> DataFrame:
    """id, label, line_id and the sizes of edge lists and properties."""
    return docs.select(
        "id", "label", "line_id",
        _entries("outE").cast("int").alias("n_out_edges"),
        _entries("inE").cast("int").alias("n_in_edges"),
        F.coalesce(F.size(F.map_keys("_prop_names")), F.lit(0)).cast("int")
        .alias("n_properties"))


def _flatten(docs: DataFrame, side: str) -> DataFrame:
    col = "inE" if side == "in" else "outE"
    nbr = "outV" if side == "in" else "inV"
    x = (docs.select(F.col("id").alias("vertex_id"), "label",
                     F.explode(col).alias("edge_label", "_list"))
         .select("vertex_id", "label", "edge_label",
                 F.posexplode("_list").alias("position", "_e")))
    src = F.col("_e.outV") if side == "in" else F.col("vertex_id")
    dst = F.col("vertex_id") if side == "in" else F.col("_e.inV")
    w = F.coalesce(F.col("_e.properties")["priority"], F.col("_e.properties")["count"])
    return x.select(
        F.lit(side).alias("side"), "vertex_id", "label", "edge_label",
        F.col("position").cast("int").alias("position"),
        F.col("_e.id").alias("edge_id"), src.alias("src"), dst.alias("dst"),
        F.col(f"_e.{nbr}").alias("neighbour"),
        variant_int(w).alias("weight"),
        F.col("_e.properties").alias("_props"))


def document_edges(docs: DataFrame) -> DataFrame:
    """In-edges of vertices labelled 'article', out-edges of all others."""
    art = docs.where(F.col("label") == "article")
    rest = docs.where(~(F.col("label") == "article"))
    return _flatten(art, "in").unionByName(_flatten(rest, "out"))


def all_edge_entries(docs: DataFrame) -> DataFrame:
    """Every entry of every outE and inE list of every vertex."""
    return _flatten(docs, "in").unionByName(_flatten(docs, "out"))


def _out_targets(edges: DataFrame, vlabel: str, elabel: str) -> DataFrame:
    return edges.where((F.col("side") == "out") & (F.col("label") == vlabel)
                       & (F.col("edge_label") == elabel))


def article_ids(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("label") == "article").select("id")


def targets_minus_articles(docs, edges, vlabel, elabel) -> DataFrame:
    """Out-edge targets of ``vlabel`` vertices that are no article id."""
    t = _out_targets(edges, vlabel, elabel).where(F.col("dst").isNotNull())
    return t.join(article_ids(docs), t["dst"] == F.col("id"), "left_anti")


def articles_without(docs, edges, vlabel, elabel) -> DataFrame:
    """Article ids that no out-edge of a ``vlabel`` vertex targets."""
    t = _out_targets(edges, vlabel, elabel).select(F.col("dst").alias("id"))
    return article_ids(docs).join(t, "id", "left_anti").distinct()


def dangling_wrote_targets(docs, edges) -> DataFrame:
    return (targets_minus_articles(docs, edges, "author", "wrote")
            .groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n_edges")))


def dangling_present_in_targets(docs, edges) -> DataFrame:
    return (targets_minus_articles(docs, edges, "keyword", "present_in")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.count_distinct("vertex_id").alias("n_keywords")))


def keywords_with_dangling_edges(docs, edges) -> DataFrame:
    """Keywords with at least one present_in entry to a missing article."""
    t = _out_targets(edges, "keyword", "present_in")
    arts = article_ids(docs).select(F.col("id").alias("_art"))
    j = t.join(arts, t["dst"] == arts["_art"], "left")
    dangling = F.col("dst").isNotNull() & F.col("_art").isNull()
    return (j.groupBy(F.col("vertex_id").alias("id"))
            .agg(F.sum(dangling.cast("long")).alias("n_dangling"),
                 F.count(F.lit(1)).alias("n_edges"))
            .where(F.col("n_dangling") > 0))


def authors_without_articles(docs, edges) -> DataFrame:
    """Authors none of whose wrote edges reaches an existing article."""
    authors = docs.where(F.col("label") == "author").select("id")
    t = _out_targets(edges, "author", "wrote")
    arts = article_ids(docs).select(F.col("id").alias("_art"))
    j = t.join(arts, t["dst"] == arts["_art"], "left")
    per = (j.groupBy(F.col("vertex_id").alias("id"))
           .agg(F.count(F.lit(1)).alias("n_edges"),
                F.sum(F.col("_art").isNotNull().cast("long")).alias("_hits")))
    return (authors.join(per, "id", "left")
            .where(F.coalesce(F.col("_hits"), F.lit(0)) == 0)
            .select("id", F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges")))


def diagnose(docs, edges) -> DataFrame:
    """The integrity report as (metric, value) rows."""
    def metric(name, df):
        return df.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit(name).alias("metric"), "value")
    parts = [
        metric("articles_without_authors", articles_without(docs, edges, "author", "wrote")),
        metric("dangling_wrote_targets",
               targets_minus_articles(docs, edges, "author", "wrote").select("dst").distinct()),
        metric("articles_without_keywords",
               articles_without(docs, edges, "keyword", "present_in")),
        metric("dangling_present_in_targets",
               targets_minus_articles(docs, edges, "keyword", "present_in")
               .select("dst").distinct()),
        metric("keywords_with_dangling_edges", keywords_with_dangling_edges(docs, edges)),
        metric("keywords", docs.where(F.col("label") == "keyword").select("id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def prune_keywords(docs, edges) -> DataFrame:
    """Vertex-mode repair: drop every keyword with a dangling edge, whole."""
    bad = keywords_with_dangling_edges(docs, edges).select("id")
    return (docs.where(F.col("label").isin(*VERTEX_LABELS))
            .join(bad, "id", "left_anti"))


def prune_edges(docs) -> tuple[DataFrame, DataFrame]:
    """Edge-mode repair: remove entries whose neighbour is not a vertex.

    Returns (summary, documents): per vertex the remaining edge counts and
    the number removed, and the repaired documents as JSON text.  The check
    is a join of all entries with the vertex ids; the positions to drop are
    then gathered per vertex and taken out of the list of all positions, in
    time linear in the length of the list.
    """
    entries = all_edge_entries(docs)
    known = docs.select(F.col("id").alias("_known"))
    j = entries.join(known, entries["neighbour"] == known["_known"], "left")
    gone = (j.where(F.col("_known").isNull())
            .groupBy("vertex_id")
            .agg(F.collect_list(F.struct("side", "edge_label", "position")).alias("_gone")))
    d = docs.join(gone, docs["id"] == gone["vertex_id"], "left").drop("vertex_id")
    d = d.withColumn("_gone", F.coalesce("_gone", F.array().cast(
        "array<struct<side:string,edge_label:string,position:int>>")))

    def keep(side, c):
        def kept(label, entries):
            gone = F.transform(F.filter("_gone", lambda g: (g["side"] == side)
                                        & (g["edge_label"] == label)), lambda g: g["position"])
            every = F.when(F.size(entries) > 0, F.sequence(F.lit(0), F.size(entries) - 1)
                           ).otherwise(F.array().cast("array<int>"))
            return F.when(entries.isNotNull(), F.transform(F.array_except(every, gone),
                                                           lambda i: F.get(entries, i)))
        return F.transform_values(c, kept)
    d = d.withColumn("outE", keep("out", F.col("outE"))).withColumn("inE", keep("in", F.col("inE")))
    summary = d.select(
        "id", "label",
        _entries("outE").cast("int").alias("n_out_edges"),
        _entries("inE").cast("int").alias("n_in_edges"),
        F.size("_gone").cast("int").alias("removed"))
    text = d.select("id", "label", F.to_json(F.struct(
        "id", "outE", "inE", "label",
        F.col("_prop_names").alias("properties")))
        .alias("document"))
    return summary, text


def schema_violations(docs, edges) -> DataFrame:
    """Labels, edge labels, property names and values outside the schema."""
    lab = (docs.where(~F.col("label").isin(*VERTEX_LABELS))
           .select("id", F.lit("label").alias("kind"), F.col("label").alias("name"),
                   F.lit(1).cast("bigint").alias("n")))
    el = (edges.where(~F.col("edge_label").isin(*EDGE_LABELS))
          .groupBy(F.col("vertex_id").alias("id"), F.col("edge_label").alias("name"))
          .agg(F.count(F.lit(1)).alias("n"))
          .select("id", F.lit("edge_label").alias("kind"), "name", "n"))
    names = docs.select("id", F.explode(F.map_keys("_prop_names")).alias("name"))
    declared = (*TEXT_PROPERTIES,)
    prop = (names.where(~F.col("name").isin(*declared))
            .groupBy("id", "name").agg(F.count(F.lit(1)).alias("n"))
            .select("id", F.lit("property").alias("kind"), "name", "n"))
    vals = (docs.select("id", F.explode("properties").alias("name", "_vals"))
            .where(F.col("name").isin(*TEXT_PROPERTIES))
            .select("id", "name", F.explode("_vals").alias("_p"))
            .where(F.coalesce(F.schema_of_variant(F.col("_p.value")), F.lit("NULL")) != "STRING")
            .groupBy("id", "name").agg(F.count(F.lit(1)).alias("n"))
            .select("id", F.lit("value").alias("kind"), "name", "n"))
    weights = (edges.select(F.col("vertex_id").alias("id"),
                            F.explode("_props").alias("name", "_w"))
               .where(F.col("name").isin(*WEIGHT_PROPERTIES) & variant_int(F.col("_w")).isNull())
               .groupBy("id", "name").agg(F.count(F.lit(1)).alias("n"))
               .select("id", F.lit("value").alias("kind"), "name", "n"))
    return lab.unionByName(el).unionByName(prop).unionByName(vals).unionByName(weights)


def _key_text(name: str) -> Column:
    first = F.get(F.col("properties")[name], 0)
    return F.coalesce(F.try_variant_get(first["value"], "$", "string"), F.lit(""))


def duplicate_keys(docs) -> DataFrame:
    """(label, key) pairs held by two or more keyword or article vertices."""
    kw = docs.where(F.col("label") == "keyword").select(
        "id", "label", _key_text("keyword").alias("key_1"), _key_text("tag").alias("key_2"),
        F.lit("").alias("key_3"))
    art = docs.where(F.col("label") == "article").select(
        "id", "label", _key_text("pmc").alias("key_1"), _key_text("pmid").alias("key_2"),
        _key_text("doi").alias("key_3"))
    return (kw.unionByName(art).groupBy("label", "key_1", "key_2", "key_3")
            .agg(F.count(F.lit(1)).alias("n_vertices"),
                 F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("n_vertices") > 1))


def mirror_mismatches(docs, edges) -> DataFrame:
    """Edges stored on one side only (edge ids ignored)."""
    ids = docs.select(F.col("id").alias("_v"))
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    e = (e.join(ids.withColumnRenamed("_v", "_s"), e["src"] == F.col("_s"), "left_semi")
         .join(ids.withColumnRenamed("_v", "_d"), e["dst"] == F.col("_d"), "left_semi"))
    k = ["edge_label", "src", "dst", "weight"]
    outs = e.where(F.col("side") == "out").select(*k).distinct()
    ins = e.where(F.col("side") == "in").select(*k).distinct()
    outs, ins = outs.alias("outs"), ins.alias("ins")
    same = F.lit(True)
    for c in k:
        same &= F.col(f"outs.{c}").eqNullSafe(F.col(f"ins.{c}"))
    a = outs.join(ins, same, "left_anti").withColumn("missing_side", F.lit("in"))
    b = ins.join(outs, same, "left_anti").withColumn("missing_side", F.lit("out"))
    return a.unionByName(b)


def loaded_vertices(docs) -> DataFrame:
    """Typed vertex rows: first value of each property as text."""
    d = docs.where(F.col("label").isin(*VERTEX_LABELS))
    lab = F.col("label")

    def field(name, label):
        return F.when(lab == label, _key_text(name))
    affs = F.transform(F.coalesce(F.col("properties")["affiliations"],
                                  F.array().cast("array<struct<id:variant,value:variant>>")),
                       lambda p: F.coalesce(F.try_variant_get(p["value"], "$", "string"),
                                            F.lit("")))
    return d.select(
        "id", "label",
        field("pmid", "article").alias("pmid"), field("pmc", "article").alias("pmc"),
        field("doi", "article").alias("doi"), field("full_title", "article").alias("full_title"),
        field("publication_year", "article").alias("publication_year"),
        field("first_name", "author").alias("first_name"),
        field("sur_name", "author").alias("sur_name"),
        F.when(lab == "author", affs).alias("affiliations"),
        field("keyword", "keyword").alias("keyword"), field("tag", "keyword").alias("tag"))


def loaded_edges(edges) -> DataFrame:
    """Typed edge rows from the out-edge lists with integer weights."""
    return (edges.where((F.col("side") == "out") & F.col("edge_label").isin(*EDGE_LABELS))
            .select("edge_label", "edge_id", "src", "dst", "weight"))


# ---- export ---------------------------------------------------------------

def _prop(idx: int, c: str) -> Column:
    return F.array(F.struct(F.lit(idx).alias("id"), F.col(c).alias("value")))


def _by_weight_then_neighbour(a: Column, b: Column) -> Column:
    return (F.when(a["w"] < b["w"], -1).when(a["w"] > b["w"], 1)
            .when(a["n"] < b["n"], -1).when(a["n"] > b["n"], 1).otherwise(0))


def _sorted_edges(c) -> Column:
    return F.transform(F.array_sort(F.collect_list(c), _by_weight_then_neighbour),
                       lambda x: x["e"])


def export_documents(graph: Graph) -> DataFrame:
    """label, id and JSON document of every vertex of ``graph``.

    Edge lists are sorted by weight, then neighbour id; both copies of an
    edge carry the edge table's id.  One aggregation per label builds the
    lists; articles gather both in-edge kinds in the same aggregation.
    """
    in_t = "struct<id:string,outV:string,properties:map<string,int>>"
    out_t = "struct<id:string,inV:string,properties:map<string,int>>"

    def in_entry(weight):
        return F.struct(F.col(weight).alias("w"), F.col("src").alias("n"), F.struct(
            "id", F.col("src").alias("outV"),
            F.create_map(F.lit(weight), F.col(weight)).alias("properties")).alias("e"))

    def out_entry(weight):
        return F.struct(F.col(weight).alias("w"), F.col("dst").alias("n"), F.struct(
            "id", F.col("dst").alias("inV"),
            F.create_map(F.lit(weight), F.col(weight)).alias("properties")).alias("e"))

    art_props = F.struct(_prop(0, "doi").alias("doi"), _prop(1, "pmid").alias("pmid"),
                         _prop(2, "pmc").alias("pmc"), _prop(3, "full_title").alias("full_title"),
                         _prop(4, "publication_year").alias("publication_year"))
    nul = lambda t: F.lit(None).cast(t)
    wrote_in = graph.wrote.select(F.col("dst").alias("vid"), in_entry("priority").alias("_w"),
                                  nul(f"struct<w:int,n:string,e:{in_t}>").alias("_p"),
                                  nul(art_props_type()).alias("_props"))
    pres_in = graph.present_in.select(F.col("dst").alias("vid"),
                                      nul(f"struct<w:int,n:string,e:{in_t}>").alias("_w"),
                                      in_entry("count").alias("_p"),
                                      nul(art_props_type()).alias("_props"))
    arts = graph.articles.select(F.col("id").alias("vid"),
                                 nul(f"struct<w:int,n:string,e:{in_t}>").alias("_w"),
                                 nul(f"struct<w:int,n:string,e:{in_t}>").alias("_p"),
                                 art_props.alias("_props"))
    a = (arts.unionByName(wrote_in).unionByName(pres_in).groupBy("vid")
         .agg(_sorted_edges("_w").alias("_wl"), _sorted_edges("_p").alias("_pl"),
              F.max("_props").alias("_props"))
         .where(F.col("_props").isNotNull()))
    a_doc = F.struct(
        F.col("vid").alias("id"),
        F.create_map().cast(f"map<string,array<{out_t}>>").alias("outE"),
        F.map_from_arrays(F.array(F.lit("wrote"), F.lit("present_in")),
                          F.array("_wl", "_pl")).alias("inE"),
        F.lit("article").alias("label"), F.col("_props").alias("properties"))
    art_docs = a.select(F.lit("article").alias("label"), F.col("vid").alias("id"),
                        F.to_json(a_doc).alias("document"))

    au_edges = (graph.wrote.groupBy(F.col("src").alias("vid"))
                .agg(_sorted_edges(out_entry("priority")).alias("_l")))
    au = graph.authors.join(au_edges, graph.authors["id"] == au_edges["vid"])
    au_props = F.struct(
        _prop(0, "first_name").alias("first_name"), _prop(1, "sur_name").alias("sur_name"),
        F.transform(F.array_sort("affiliations"),
                    lambda x: F.struct(F.lit(200).alias("id"), x.alias("value")))
        .alias("affiliations"))
    au_doc = F.struct("id", F.create_map(F.lit("wrote"), F.col("_l")).alias("outE"),
                      F.create_map().cast(f"map<string,array<{in_t}>>").alias("inE"),
                      F.lit("author").alias("label"), au_props.alias("properties"))
    au_docs = au.select(F.lit("author").alias("label"), "id", F.to_json(au_doc).alias("document"))

    kw_edges = (graph.present_in.groupBy(F.col("src").alias("vid"))
                .agg(_sorted_edges(out_entry("count")).alias("_l")))
    k = graph.keywords.join(kw_edges, graph.keywords["id"] == kw_edges["vid"])
    k_props = F.struct(_prop(0, "keyword").alias("keyword"), _prop(1, "tag").alias("tag"))
    k_doc = F.struct("id", F.create_map(F.lit("present_in"), F.col("_l")).alias("outE"),
                     F.create_map().cast(f"map<string,array<{in_t}>>").alias("inE"),
                     F.lit("keyword").alias("label"), k_props.alias("properties"))
    k_docs = k.select(F.lit("keyword").alias("label"), "id", F.to_json(k_doc).alias("document"))
    return art_docs.unionByName(au_docs).unionByName(k_docs)


def art_props_type() -> str:
    p = "array<struct<id:int,value:string>>"
    return (f"struct<doi:{p},pmid:{p},pmc:{p},full_title:{p},publication_year:{p}>")


def write_documents(docs: DataFrame, path: str, by_label: bool = True) -> None:
    """Write documents as JSON lines, one folder per label when ``by_label``.

    The files are compressed with gzip, which Spark's readers undo by themselves: the
    text is mostly hashes and repeated names, and takes a third of the space.
    """
    out = docs.select("label", "document") if by_label else docs.select("document")
    w = out.write.mode("overwrite").option("compression", "gzip")
    if by_label:
        w = w.partitionBy("label")
    w.text(path)
