"""Language identification by Bayesian fusion of text, markup, address and host.

The text gives a likelihood for each language from its three-byte groups. Texts alone
also tell how reliable the rest is: grouped counts over all rows give, for each
language, how often a language is declared and how often an address suffix occurs,
and for each host how its pages spread over the languages. A host with few pages
leans on its suffix, and that on all pages. The evidence is added up as log
probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook.llm.words import blocks, utf8
from gradebook.sources.sinks import checkpointed

# Documents of each language that the text model is fitted on, about, and how much of each text.
SAMPLE = 1_000
SAMPLE_CHARS = 5_000
# Languages looked up at a time; bounds the temporary arrays, which take 4 bytes for each and byte of text.
_AT_ONCE = 8
_CODES = 1 << 16
# Neighbouring groups of bytes overlap, so each counts as a third of an observation; and no text
# counts more than so many, or nothing else would ever matter.
_EVIDENCE, _MOST = 1 / 3, 300
# Rows that a prior is worth against what a host, suffix or declaration was seen with.
_PRIOR_ROWS = 5.0
# A text is strange to a language if its groups are on average so much less likely than usual, or
# closer to groups never seen, and in no known language if it is strange to all. Short texts and
# those with some numbers or names in them pass.
_STRANGE, _LEAST = 6.0, 100
# Mean log likelihood in a language that a text is strange to: less than any that is counted.
_FOREIGN = -30.0


def _groups(data: np.ndarray) -> np.ndarray:
    """Codes of every three neighbouring bytes, without case and with all white space alike."""
    plain = np.where((data >= 0x41) & (data <= 0x5A), data + 32, np.where(data <= 0x20, 0x20, data)).astype(np.uint32)
    mixed = (plain[:-2] * np.uint32(0x9E3779B1) + plain[1:-1]) * np.uint32(0x85EBCA77) + plain[2:]
    return ((mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(16)).astype(np.int64)


class TextModel:
    """Likelihoods of three-byte groups for each language."""

    def __init__(self, texts: pa.Array, languages: list[str]):
        self.languages = sorted(set(languages))
        counts = np.full((len(self.languages), _CODES), 0.01)
        for text, language in zip(texts.to_pylist(), languages):
            data = np.frombuffer(f" {text} ".encode(), dtype=np.uint8)
            counts[self.languages.index(language)] += np.bincount(_groups(data), minlength=_CODES)
        logs = np.log(counts / counts.sum(axis=1, keepdims=True))
        self._log = logs.T.astype(np.float32).copy()
        # What a group of the language itself is worth on average, and one that it never had. With
        # little text these are close, and a language without any knows no text.
        seen = counts - 0.01
        usual = (seen * logs).sum(axis=1) / np.maximum(seen.sum(axis=1), 1)
        never = np.log(0.01 / counts.sum(axis=1))
        self.least = np.where(seen.sum(axis=1) > 0.5, np.maximum(usual - _STRANGE, (usual + never) / 2), 0.0)

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean log likelihood of each text's groups in each language, and how many there are."""
        data, offsets = utf8(texts)
        sizes = np.maximum(np.diff(offsets) - 2, 0)
        means = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(sizes)
        if len(full):
            groups = _groups(data)
            # Groups that reach over a text's end are left out by ending two bytes earlier.
            edges = np.stack((offsets[full], offsets[full] + sizes[full]), axis=1).ravel()
            for k in range(0, len(self.languages), _AT_ONCE):
                logs = self._log[:, k : k + _AT_ONCE][groups]
                inside = np.add.reduceat(np.concatenate((logs, np.zeros((1, logs.shape[1]), np.float32))), edges, axis=0, dtype=np.float64)[::2]
                means[full, k : k + _AT_ONCE] = inside / sizes[full][:, None]
        return means, sizes


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> TextModel:
    """Fit on a bounded sample of each language's documents; without any, all texts are in "und".

    However rare a language is, it is known to the model. Copies count once.
    """
    known = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).alias("language"), F.substring(text, 1, SAMPLE_CHARS).alias("text"), F.xxhash64(key, text).alias("mark")
    )
    # One row per language. Its documents are chosen by hash, at a rate that takes all of a rare one.
    sizes = known.groupBy("language").agg(F.approx_count_distinct("mark").alias("size"))
    rates = sizes.select("language", (F.lit(SAMPLE) / F.col("size")).alias("rate"))
    chosen = known.join(F.broadcast(rates), "language").where(F.pmod("mark", F.lit(1_000_000_007)) < F.col("rate") * 1_000_000_007)
    rows = chosen.groupBy("language", "mark").agg(F.first("text").alias("text")).orderBy("language", "mark").toArrow()
    if not len(rows):
        return TextModel(pa.array([""]), ["und"])
    return TextModel(rows["text"], rows["language"].to_pylist())


def text_evidence(model: TextModel, text: str) -> Column:
    """Column of log likelihoods, one for each language; null where the text is in none of them.

    Null and empty texts, and those of fewer than three bytes, have no evidence: zeros.
    """

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in blocks(texts):
            means, sizes = model.log_likelihoods(part)
            foreign = (sizes > _LEAST)[:, None] & (means < model.least)
            strange = foreign.all(axis=1)
            scores = np.where(foreign, _FOREIGN, means) * (np.minimum(sizes, _MOST) * _EVIDENCE)[:, None]
            out += [None if odd else row for odd, row in zip(strange, scores.tolist())]
        return pa.array(out, pa.list_(pa.float64()))

    # Marked so, Spark computes it once for a filter and the columns after it, not once for each.
    return evidence.asNondeterministic()(F.col(text))


def _shares(languages: int, counts: str, prior: Column) -> Column:
    """Counts with the prior mixed in, as shares."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(F.sequence(F.lit(0), F.lit(languages - 1)), lambda k: (
        F.get(F.col(counts), k) + F.lit(_PRIOR_ROWS) * F.get(prior, k)) / (total + _PRIOR_ROWS))


def identify(
    rows: DataFrame, model: TextModel, text: str, declared: str | None = None, suffix: str | None = None, host: str | None = None
) -> DataFrame:
    """``rows`` with ``language`` and ``language_probability`` (columns of these names are replaced).

    ``declared``, ``suffix`` and ``host`` name columns of further evidence; a null in
    them says nothing. Texts without evidence are judged by the rest. ``language`` is
    null for texts in none of the model's languages, and where nothing at all is known.
    """
    n = len(model.languages)
    given = {name: F.col(c).cast("string") if c else F.lit(None).cast("string") for name, c in (("declared", declared), ("suffix", suffix), ("host", host))}
    evidence = text_evidence(model, text)
    seen = rows.select(evidence.alias("evidence"), *(c.alias(name) for name, c in given.items()))
    # How many rows of each kind look like each language by their text alone.
    counted = checkpointed(
        seen.where("array_max(evidence) < 0").withColumn("best", F.array_position("evidence", F.array_max("evidence")) - 1)
        .groupBy("declared", "suffix", "host", "best").count()
    )
    by_language = [F.coalesce(F.sum(F.when(F.col("best") == k, F.col("count"))), F.lit(0)).cast("double") for k in range(n)]
    total = np.array(counted.agg(*by_language).first()) + 1
    base = F.array(*map(F.lit, (total / total.sum()).tolist()))

    def counts_of(*keys: str) -> DataFrame:
        known = counted.dropna(subset=list(keys)).groupBy(*keys)
        return known.agg(F.array(*by_language).alias("counts"))

    # Stored, so that Spark knows their size before it chooses how to join them.
    priors = {
        "declared": checkpointed(counts_of("declared").select("declared", _shares(n, "counts", base).alias("share"))),
        "suffix": checkpointed(counts_of("suffix").select("suffix", _shares(n, "counts", base).alias("share"))),
    }
    hosts = counted.where("host IS NOT NULL").groupBy("host").agg(F.array(*by_language).alias("counts"), F.min("suffix").alias("suffix"))
    hosts = hosts.join(priors["suffix"], "suffix", "left")
    priors["host"] = checkpointed(hosts.select("host", _shares(n, "counts", F.coalesce("share", base)).alias("share")))

    out = rows.drop("language", "language_probability").withColumn("evidence__text", evidence)
    for name, table in priors.items():
        out = out.withColumn(f"evidence__key_{name}", given[name]).join(
            table.select(F.col(name).alias(f"evidence__of_{name}"), F.col("share").alias(f"evidence__{name}")),
            F.col(f"evidence__key_{name}") == F.col(f"evidence__of_{name}"), "left",
        )
    place = F.coalesce("evidence__host", "evidence__suffix", base)
    # A declaration is as likely in a language as the language is among its rows, over the language's own share.
    scores = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: (
        F.get(F.col("evidence__text"), k) + F.ln(F.get(place, k))
        + F.coalesce(F.ln(F.get(F.col("evidence__declared"), k) / F.get(base, k)), F.lit(0.0))
    ))
    out = out.withColumn("evidence__all", scores)
    top = F.array_max("evidence__all")
    known = F.expr("array_min(evidence__text) < 0 OR coalesce(evidence__host, evidence__suffix, evidence__declared) IS NOT NULL")
    names = F.array(*map(F.lit, model.languages))
    share = 1 / F.aggregate("evidence__all", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    out = out.withColumn("language", F.when(known, F.get(names, F.array_position("evidence__all", top).cast("int") - 1)))
    out = out.withColumn("language_probability", F.when(known, share))
    return out.drop(*(c for c in out.columns if c.startswith("evidence__")))


def page_evidence(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, the visible ``text`` of web pages, and what markup and address say: ``declared``, ``suffix``, ``host``."""
    text = F.regexp_replace(F.col(html), r"(?is)<!--.*?-->|<(script|style|nav)\b.*?</\1\s*>|<[^>]*>|&#?\w+;", " ")
    host = F.lower(F.try_parse_url(F.col(url), F.lit("HOST")))
    declared = F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1))
    return pages.select(
        F.col(key), text.alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
        F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit("")).alias("suffix"),
        F.regexp_replace(host, r"^(www|m)\.", "").alias("host"),
    )
