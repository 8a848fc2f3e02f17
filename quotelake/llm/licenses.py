"""Find licence texts, notices and names in documents by signature rules.

Rules are regular expressions over a text's words, each gated by a keyword: a
rule is tried only on texts that hold its keyword as a word.  Words carry their
place while they are searched, so a finding knows which words it covers.
Findings overlap, since a notice holds the licence's name: one that lies within
a finding of an equal or more telling section gives way to it.

Everything is a column expression, computed row by row without a shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.license_rules import BASE_RULES, HINT_RULES, NAME_RULES, NOTICE_RULES, TEXT_RULES

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Sections of rules and how surely a finding of each means that the text is under the licence.  The base section is counted
# apart: its findings neither give way nor make others give way.
SECTIONS = [(BASE_RULES, 0.6), (TEXT_RULES, 1.0), (NOTICE_RULES, 0.9), (NAME_RULES, 0.6), (HINT_RULES, 0.2)]
_RULE = "struct<label:string,keyword:string,pattern:string,section:int,sure:double,place:int>"
FINDINGS = "array<struct<start:bigint,end:bigint,label:string,sure:double,base:boolean>>"
# Findings compared one by one; earlier ones are summed up by how far they reach.
RUN = 256


def _place_pattern(pattern: str) -> str:
    """The rule's expression for words that carry their place, like `` gpl@17``."""
    gaps = re.sub(r" <(\d+)>", r"( [^@]+){0,\1}?", " " + pattern)
    return " " + gaps[1:].replace(" ", r"@\d+ ") + r"@\d+"


def read_rules(sections: list[tuple[str, float]]) -> list[dict]:
    """The rules of all sections in their order, ready to be searched for."""
    rules = [(line.split(" | "), section, sure) for section, (lines, sure) in enumerate(sections) for line in lines.strip().splitlines()]
    return [{"label": label, "keyword": keyword, "pattern": _place_pattern(pattern), "section": section, "sure": sure, "place": place}
            for place, ((label, keyword, pattern), section, sure) in enumerate(rules)]


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _findings(words: Column, rules: Column, keywords: Column) -> Column:
    """All places of all rules in a list of words."""
    def places(text: Column, rule: Column) -> Column:
        return F.transform(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), lambda found: F.struct(
            F.regexp_extract(found, r"@(\d+)", 1).cast("long").alias("start"),
            (F.regexp_extract(found, r"@(\d+)$", 1).cast("long") + 1).alias("end"),
            rule["place"].alias("place"), rule["section"].alias("section"), rule["sure"].alias("sure"), rule["label"].alias("label")))

    def search(known: Column) -> Column:
        placed = F.concat(F.lit(" "), F.array_join(F.transform(words, lambda w, i: F.concat(w, F.lit("@"), i.cast("string"))), " "))
        tried = F.filter(rules, lambda rule: F.array_contains(known, rule["keyword"]))
        return F.when(F.size(known) > 0, _with(placed, lambda text: F.flatten(F.transform(tried, lambda rule: places(text, rule)))))

    return _with(F.array_intersect(words, keywords), search)


def _outermost(findings: Column, sections: int) -> Column:
    """Findings that don't lie within another one of the same or an earlier section.

    In order of start, then of falling end, whatever holds a finding comes
    before it.  Findings are taken in runs; of all earlier runs only how far
    each section reaches is kept.
    """
    in_order = F.array_sort(F.transform(findings, lambda f: F.struct(
        f["start"], (-f["end"]).alias("back"), f["place"], f["end"], f["section"], f["sure"], f["label"])))
    firsts = F.filter(F.transform(F.sequence(F.lit(0), F.floor(F.size(findings) / RUN).cast("int")), lambda i: i * RUN), lambda i: i < F.size(findings))
    runs = F.transform(firsts, lambda i: F.slice(in_order, i + 1, RUN))
    nowhere = F.array_repeat(F.lit(0).cast("long"), sections)

    def step(state: Column, run: Column) -> Column:
        def inside(f: Column, i: Column) -> Column:
            near = F.exists(F.slice(run, F.lit(1), i), lambda g: (g["section"] <= f["section"]) & (g["end"] >= f["end"]))
            return near | (F.get(state["reach"], f["section"]) >= f["end"])

        reach = F.transform(state["reach"], lambda end, section: F.greatest(end, F.array_max(F.transform(
            F.filter(run, lambda g: g["section"] <= section), lambda g: g["end"]))))
        return F.struct(reach.alias("reach"), F.concat(state["kept"], F.array(F.filter(run, lambda f, i: ~inside(f, i)))).alias("kept"))

    start = F.struct(nowhere.alias("reach"), F.slice(runs, 1, 0).alias("kept"))
    return F.aggregate(runs, start, step, lambda state: F.flatten(state["kept"]))


def scan_licenses(docs: DataFrame, text: str = "text", into: str = "licenses", count: str = "n_words",
                  sections: list[tuple[str, float]] | None = None) -> DataFrame:
    """Add the number of words of each text and its licence findings, in order of their start.

    A finding has ``label``, the words it covers (``start`` to ``end``,
    exclusive), how ``sure`` it is and whether it is of the ``base`` section.
    A null or empty text has no words and no findings.  Columns with the names
    of the new ones are replaced.
    """
    sections = sections or SECTIONS
    listed = read_rules(sections)
    rules = F.from_json(F.lit(json.dumps(listed)), f"array<{_RULE}>")
    keywords = F.array(*[F.lit(k) for k in sorted({r["keyword"] for r in listed})])
    words = F.filter(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), NO_WORD), lambda w: w != "")

    def resolved(found: Column) -> Column:
        parts = [F.filter(found, lambda f: f["section"] == 0), _outermost(F.filter(found, lambda f: f["section"] > 0), len(sections))]
        return F.array_sort(F.concat(*[F.transform(part, lambda f: F.struct(
            f["start"], f["end"], f["label"], f["sure"], (f["section"] == 0).alias("base"))) for part in parts]))

    def scanned(words: Column) -> Column:
        found = _with(_findings(words, rules, keywords), lambda found: F.when(found.isNotNull(), resolved(found)))
        return F.struct(F.size(words).cast("long").alias(count), F.coalesce(found, F.array().cast(FINDINGS)).alias(into))

    kept = [c for c in docs.columns if c.lower() not in (into.lower(), count.lower())]
    return docs.select(*kept, F.inline(F.transform(F.array(words), scanned)))
