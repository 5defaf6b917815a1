"""Finding personal data: exact patterns, and further spans by weak supervision.

The patterns' matches always count. Looser candidates (disguised addresses, telephone numbers without a country code, keys and
tokens) are judged by labelers that may be wrong: a pattern of the usual shape, a gazetteer of domain endings, area codes and names
of secrets, and the words before the span. Expectation-maximisation estimates from their votes, over all documents, how
reliable each labeler is, and with these estimates trains the final classifier: the probability of each shape of span.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import saved

#: Kinds that have an exact pattern, then the others.
EXACT = ("email", "ip", "card", "phone")
KINDS = (*EXACT, "secret")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC = re.compile(r"[+0-9][\x20().0-9+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_LOOSE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]{1,64}\s?(?:\(at\)|\[at\]| at )\s?[A-Za-z0-9-]{1,63}(?:(?:\s?(?:\(dot\)|\[dot\]| dot )\s?|\.)[A-Za-z0-9-]{2,63}){1,4}"),
    "phone": re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
    "secret": re.compile(r"[A-Za-z0-9_+/-]{16,512}"),
}
#: What every loose address holds; a text without it needs no slower search.
_AT = re.compile(r"\(at\)|\[at\]| at ")
_USUAL = {"email": re.compile(r"(?:\(|\[)(?:at|dot)(?:\)|\])"), "phone": re.compile(r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|([0-9]{3})([.-])[0-9]{3}\2[0-9]{4}"), "secret": re.compile(r"^(?:[0-9a-f]+|[0-9A-F]+|(?=.*[A-Z])(?=.*[a-z]).*[0-9].*[0-9].*)$")}
#: Endings of domains; area codes by their rule: the first digit is 2 to 9, and no code ends in 11; names of secrets, which come before them.
_GAZETTEER = {"email": re.compile(r"\b(?:com|org|net|edu|gov|info|de|fr|es|uk)$"), "phone": re.compile(r"\(?[2-9](?!11)[0-9]{2}"), "secret": re.compile(r"(?:token|secret|passw(?:or)?d|pwd|key|auth|bearer|credentials?)\W{1,6}$", re.I)}
_CONTEXT = {"email": re.compile(r"(?:e-?mail|mail|contact|write|reach|correo|courriel)\W*(?:\w+\W+)?$", re.I), "phone": re.compile(r"(?:phone|tel|telefon|call|mobile|cell|fax|tél|llame)\W*(?:\w+\W+)?$", re.I), "secret": re.compile(r"[=:]\s?[\"']?$")}


def _luhn(digits: str) -> bool:
    double = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return sum(double[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every match of the four patterns that passes its check, by start, then kind. Takes linear time."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        match = _HOST.match(text, at) if start < at else None
        if match:
            found.append((start, 0, match.end()))
            free = match.end()
        at = text.find("@", max(at + 1, free))
    for run in _NUMERIC.finditer(text):
        a, b = run.span()
        if b - a < 7:
            continue
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text, a, b) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text, a, b):
            digits = re.sub("[^0-9]", "", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text, a, b) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def loose_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, str]]:
    """(start, kind, end, votes, shape) of further candidates that touch no exact span. Votes: one bit for each labeler."""
    found = []
    for kind, name in enumerate(KINDS):
        if name not in _LOOSE or name == "email" and not _AT.search(text):
            continue
        for m in _LOOSE[name].finditer(text):
            # A key mixes letters and digits; long words and numbers are none.
            if name == "secret" and (m[0].isalpha() or not re.search("[0-9]", m[0]) or not re.search("[A-Za-z]", m[0])):
                continue
            if all(m.end() <= a or b <= m.start() for a, _, b in taken):
                before = text[max(0, m.start() - 30) : m.start()]
                votes = bool(_USUAL[name].search(m[0])) + 2 * bool(_GAZETTEER[name].search(before if name == "secret" else m[0])) + 4 * bool(_CONTEXT[name].search(before))
                # What matters of a key is how long it is and which characters it has, not their order.
                parts = [p for p in ("[0-9]", "[a-z]", "[A-Z]", "[^0-9A-Za-z]") if re.search(p, m[0])]
                shape = f"{len(m[0])}{''.join(parts)}" if name == "secret" else re.sub(r"[0-9]+", "0", re.sub(r"[^\W\d_]+", "a", m[0]))
                found.append((m.start(), kind, m.end(), votes, shape))
    return found


def vote_ratios(counts: dict[int, int], rounds: int = 30) -> dict[int, float]:
    """How much more often true spans get each combination of votes than false ones, by expectation-maximisation.

    ``counts`` has the number of candidates of one kind for each combination. Each labeler has a rate of votes for true and one for false spans.
    """
    hit, miss, prior, ratios = [0.8] * 3, [0.2] * 3, 0.5, {}
    for _ in range(rounds):
        for votes in range(8):
            on = [votes >> i & 1 for i in range(3)]
            ratios[votes] = math.prod(h / m if o else (1 - h) / (1 - m) for h, m, o in zip(hit, miss, on, strict=True))
        sure = {votes: prior * ratios[votes] / (prior * ratios[votes] + 1 - prior) for votes in counts}
        true = sum(n * sure[v] for v, n in counts.items())
        false = sum(n * (1 - sure[v]) for v, n in counts.items())
        for i in range(3):
            hit[i] = (sum(n * sure[v] for v, n in counts.items() if v >> i & 1) + 4) / (true + 5)
            miss[i] = (sum(n * (1 - sure[v]) for v, n in counts.items() if v >> i & 1) + 1) / (false + 5)
        prior = (true + 1) / (true + false + 2)
    return ratios


def reliabilities(counts: DataFrame, rounds: int = 30) -> DataFrame:
    """``counts`` (kind, shape, votes, n) with ``sure``, the probability that such a candidate is personal data.

    The labelers' rates come from the numbers of each kind and combination of votes, at most eight for a kind. With them, every shape gets its own
    rate of true spans, the final classifier's weight for it, however many shapes there are.
    """
    by_votes: dict[int, dict[int, int]] = {}
    for row in counts.groupBy("kind", "votes").agg(F.sum("n").alias("n")).collect():
        by_votes.setdefault(row["kind"], {})[row["votes"]] = row["n"]
    known = [F.lit(x) for kind, of in by_votes.items() for votes, ratio in vote_ratios(of).items() for x in (8 * kind + votes, ratio)]
    if not known:
        return counts.withColumn("sure", F.lit(0.0))
    rated = counts.withColumn("_r", F.create_map(*known)[8 * F.col("kind") + F.col("votes")])
    likely = lambda prior, ratio: prior * ratio / (prior * ratio + 1 - prior)
    shapes = rated.groupBy("kind", "shape").agg(F.collect_list(F.struct("n", "_r")).alias("_all"), F.sum("n").alias("_n"))
    true = lambda prior: F.aggregate("_all", F.lit(0.0), lambda total, v: total + v["n"] * likely(prior, v["_r"]))
    weight = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), F.lit(0.5), lambda prior, _: (true(prior) + 1) / (F.col("_n") + 2))
    return rated.join(shapes.select("kind", "shape", weight.alias("_p")), ["kind", "shape"]).select(*counts.columns, likely(F.col("_p"), F.col("_r")).alias("sure"))


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, ``base`` and ``further``, arrays of (start, kind, end) in code points.

    ``base`` has what the patterns match, ``further`` the other candidates that the classifier finds at least ``least`` likely.
    A null text is empty and has no spans. Repeated rows and null ids are kept. An empty table gives an empty result.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            base = [exact_spans(t or "") for t in rows["text"]]
            loose = [loose_spans(t or "", b) for t, b in zip(rows["text"], base, strict=True)]
            plain = lambda spans, names: [dict(zip(names, s, strict=True)) for s in spans]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "base": [plain(b, ("start", "kind", "end")) for b in base], "loose": [plain(x, ("start", "kind", "end", "votes", "shape")) for x in loose]})

    span = "start:int,kind:int,end:int"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    searched = texts.mapInPandas(search, f"doc_id long, base array<struct<{span}>>, loose array<struct<{span},votes:int,shape:string>>")
    # Rows may share an id, so each gets a number of its own, which the written table keeps.
    found = saved(searched.withColumn("_row", F.monotonically_increasing_id()), "personal-data")
    loose = found.select("_row", F.inline("loose"))
    sure = reliabilities(saved(loose.groupBy("kind", "shape", "votes").agg(F.count(F.lit(1)).alias("n")), "span-shapes"))
    chosen = loose.join(sure.filter(F.col("sure") >= least).select("kind", "shape", "votes"), ["kind", "shape", "votes"])
    further = chosen.groupBy("_row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("further"))
    none = F.array().cast(f"array<struct<{span}>>")
    return found.join(further, "_row", "left").select("doc_id", "base", F.coalesce("further", none).alias("further"))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of all spans, by start, then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
