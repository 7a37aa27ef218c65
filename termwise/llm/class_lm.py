"""Scores documents with a class-based n-gram language model.

Words are assigned to classes; a text's probability is that of its sequence of
classes times that of each word within its class. Classes come from exchange
clustering: each word in turn moves to the class that makes its neighbours most
probable. All neighbours count, by the class they have at the time. The words to
cluster are dealt over the cluster; all of them see the same counts and half of
them may move in a round.

The most frequent words have numbers that every task knows, and are clustered in
rounds. Every other word of the training texts then gets the class that suits its
neighbours best; these classes are a table that is joined to the texts, so the
vocabulary may be of any size. Texts are split into words twice: to count them, and
to store them as numbers, from which everything else is computed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.shared import bounded_batches, read_table
from termwise.sources.sinks import checkpointed

#: Stands for the end of a text; no word can hold a line break.
END = b"\n"
#: Words with numbers by default, those of them that are clustered first, classes, and rounds.
FREQUENT, FIRST, CLASSES, ROUNDS = 150_000, 500, 32, 6
#: The last kind is that of words without a class.
KINDS = CLASSES + 1
_LONGEST, _BLOCK = 100, 512


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of several texts in a row, with an end after each text, and where each text stops."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = parts.flatten().cast(pa.binary())
    # Blanks around a text leave empty words.
    full = np.flatnonzero(pc.binary_length(words))
    stops = np.searchsorted(full, np.cumsum(pc.list_value_length(parts)))
    order = np.insert(full, stops, len(words))
    return pa.concat_arrays([words, pa.array([END])]).take(pa.array(order)), stops + np.arange(1, len(stops) + 1)


def count_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and its count ``n`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(tokens(batch.column(0))[0])
            yield pa.RecordBatch.from_arrays(found.flatten(), ["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, room: int | None) -> list[tuple[bytes, int]]:
    """The most frequent words with their counts, about ``room`` at most, or all of them.

    Words are first tallied by how frequent they are, so the driver gets about as
    many words as it keeps. Of the last level, a share goes in that fills the room."""
    short = counts.where(F.length("word") <= _LONGEST) if room is not None else counts
    short, last, share = short.withColumn("level", F.floor(F.log("n") * 1000)), -1, 1.0
    levels = short.groupBy("level").agg(F.count("*")).collect() if room is not None else []
    for level, n in sorted(levels, reverse=True):
        if n > room:
            last, share = level, room / n
            break
        room -= n
    drawn = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))
    found = short.where((F.col("level") > last) | (F.col("level") == last) & drawn).select("word", "n").collect()
    return sorted(((bytes(r.word), r.n) for r in found), key=lambda w: (-w[1], w[0]))


def _numbering(numbered: Broadcast) -> Callable[[Column], Column]:
    """A text's tokens as 32-bit numbers, their places among the ``numbered`` words, and the tokens without one, which all have the next number."""

    @F.arrow_udf("ids binary, others array<binary>")
    def number(texts: pa.Array) -> pa.Array:
        words, stops = tokens(texts)
        ids = pc.fill_null(pc.index_in(words, value_set=numbered.value), len(numbered.value)).to_numpy()
        other = ids == len(numbered.value)
        stops = np.append(0, stops)
        places = pa.py_buffer((stops * 4).astype(np.int32))
        others = pa.ListArray.from_arrays(np.append(0, np.cumsum(other))[stops].astype(np.int32), words.filter(pa.array(other)))
        return pa.StructArray.from_arrays([pa.Array.from_buffers(pa.binary(), len(texts), [None, places, pa.py_buffer(ids)]), others], ["ids", "others"])

    return number


def _joined(texts: pd.Series, kind: type = np.int32) -> np.ndarray:
    """The numbers of several texts in a row. Each text ends with the end token, so the next one starts after it."""
    return np.frombuffer(b"".join(texts), kind)


def _pairs(texts: DataFrame, kinds: Callable[[pd.Series], np.ndarray], size: int) -> np.ndarray:
    """How often each kind of token stands before each other one, of ``size`` kinds.

    ``kinds`` gives those of several texts in a row; a text starts after an end."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            own = kinds(batch.iloc[:, 0]).astype(np.int64)
            np.add.at(total, np.roll(own, 1) * size + own, 1)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "n": total[at]})

    found = texts.mapInPandas(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(size * size)
    table[found["at"]] = found["n"]
    return table.reshape(size, size)


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _best_classes(counts: np.ndarray, own: np.ndarray, pairs: np.ndarray, alone: bool = False) -> np.ndarray:
    """The class that makes each word's neighbours most probable.

    A row of ``counts`` has a word's neighbours before it by class, then those after it.
    Only words that move ``alone`` may go to an empty class, as all others would go there together."""
    near, total = np.concatenate([pairs[:, :CLASSES], pairs.T[:, :CLASSES]]), pairs[:, :CLASSES].sum(axis=0)
    best = np.zeros(len(counts), np.int64)
    for start in range(0, len(counts), _BLOCK):
        part = counts[start:start + _BLOCK]
        mine = own[start:start + _BLOCK, None] == np.arange(CLASSES)
        word, place = np.nonzero(part)
        n, size = part[word, place][:, None].astype(float), part[:, :KINDS].sum(axis=1)[:, None].astype(float)
        rows, rest = near[place] - n * mine[word], total - size * mine
        gain = -2 * (_x_log_x(rest + size) - _x_log_x(rest))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        gain[word[first]] += np.add.reduceat(_x_log_x(rows + n) - _x_log_x(rows), first)
        if not alone:
            gain[:, total == 0] = -np.inf
        best[start:start + _BLOCK] = gain.argmax(axis=1)
    return best


def _first_classes(ids: DataFrame, size: int) -> np.ndarray:
    """Classes of the ``FIRST`` most frequent words, which move one after the other, so that each sees the moves before it."""
    first = min(FIRST, size)
    pairs = _pairs(ids, lambda texts: np.minimum(_joined(texts), first), first + 1)
    own = np.append(np.arange(first) % CLASSES, CLASSES)
    member = np.eye(KINDS)[own]
    after = pairs @ member
    for _ in range(ROUNDS):
        for word in range(first):
            near = np.concatenate([pairs[:, word] @ member, after[word]])
            best = _best_classes(near[None], own[word:word + 1], member.T @ after, alone=True)[0]
            if best != own[word]:
                after[:, own[word]] -= pairs[:, word]
                after[:, best] += pairs[:, word]
                own[word], member[word] = best, np.eye(KINDS)[best]
    return own[:first]


def cluster_words(texts: DataFrame, size: int) -> np.ndarray:
    """Class of each numbered word.

    The most frequent ones start with classes; the others wait for a neighbour that has
    one, until the last rounds. In each round, the neighbours of half of the words are
    counted by their current class. Tasks and the driver hold tables whose size depends
    on the number of numbered words alone."""
    context, ids = texts.sparkSession.sparkContext, texts.select("ids")
    classes = np.full(size + 1, CLASSES)
    start = _first_classes(ids, size)
    classes[:len(start)] = start
    for turn in range(ROUNDS):
        state, odd = context.broadcast(classes), turn % 2
        pairs = context.broadcast(_pairs(ids, lambda texts, state=state: state.value[_joined(texts)], KINDS))

        def neighbours(batches: Iterator[pd.DataFrame], state=state, odd=odd) -> Iterator[pd.DataFrame]:
            total = np.zeros((size // 2 + 1) * 2 * KINDS, np.int32)
            for batch in batches:
                words = _joined(batch["ids"])
                own = state.value[words]
                at = np.flatnonzero((words % 2 == odd) & (words < size))
                row = words[at].astype(np.int64) // 2 * 2 * KINDS
                np.add.at(total, row + own[at - 1], np.int32(1))
                np.add.at(total, row + KINDS + own[(at + 1) % len(own)], np.int32(1))
            step = _BLOCK * 2 * KINDS
            for block in range(0, len(total), step):
                places = np.flatnonzero(total[block:block + step])
                if len(places):
                    yield pd.DataFrame({"block": [block // step], "places": [places.astype(np.int32).tobytes()], "n": [total[block + places].tobytes()]})

        def exchange(batches: Iterator[pd.DataFrame], state=state, odd=odd, pairs=pairs, last=turn >= ROUNDS - 2) -> Iterator[pd.DataFrame]:
            found: dict[int, np.ndarray] = {}
            for batch in batches:
                for block, places, n in zip(batch["block"], batch["places"], batch["n"]):
                    total = found.setdefault(block, np.zeros(_BLOCK * 2 * KINDS, np.int64))
                    total[np.frombuffer(places, np.int32)] += np.frombuffer(n, np.int32)
            for block, total in found.items():
                words = np.arange(block * _BLOCK, (block + 1) * _BLOCK) * 2 + odd
                words = words[words < size]
                counts = total.reshape(_BLOCK, -1)[:len(words)]
                ready = (counts.sum(axis=1) > counts[:, [CLASSES, -1]].sum(axis=1)) | last
                words, counts = words[ready], counts[ready]
                best = _best_classes(counts, state.value[words], pairs.value)
                yield pd.DataFrame({"word": words, "best": best})

        moved = ids.mapInPandas(neighbours, "block int, places binary, n binary").repartition("block").mapInPandas(exchange, "word int, best int").toPandas()
        classes = classes.copy()
        classes[moved["word"]] = moved["best"]
    return classes[:size]


def place_other_words(texts: DataFrame, classes: Broadcast, pairs: np.ndarray) -> DataFrame:
    """``word``, its count ``n`` and its best ``class``, for each word without a number."""
    pairs = texts.sparkSession.sparkContext.broadcast(pairs)

    @F.pandas_udf("array<int>")
    def around(texts: pd.Series) -> pd.Series:
        ids = _joined(texts)
        own = classes.value[ids]
        codes, other = np.roll(own, 1) * KINDS + np.roll(own, -1), ids == len(classes.value) - 1
        ends = np.cumsum(texts.map(len).to_numpy() // 4)
        return pd.Series([codes[a:b][other[a:b]] for a, b in zip([0, *ends], ends)])

    def best(word: np.ndarray, code: np.ndarray, times: np.ndarray, size: int) -> np.ndarray:
        counts = np.zeros((size, 2 * KINDS))
        np.add.at(counts, (word, code // KINDS), times)
        np.add.at(counts, (word, KINDS + code % KINDS), times)
        return _best_classes(counts, np.full(size, CLASSES), pairs.value)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most words stand in one place only, so their class follows from the two neighbours there.
        every = np.arange(KINDS * KINDS)
        once = best(every, every, np.ones(len(every)), len(every))
        for batch in batches:
            word, n, codes, times = batch.columns
            sizes, codes, times = pc.list_value_length(codes).to_numpy(), codes.flatten().to_numpy(), times.flatten().to_numpy()
            found, often = once[codes[np.cumsum(sizes) - sizes]], n.to_numpy() > 1
            part = np.repeat(often, sizes)
            found[often] = best(np.repeat(np.arange(often.sum()), sizes[often]), codes[part], times[part], often.sum())
            yield pa.RecordBatch.from_arrays([word, n, pa.array(found, pa.int32())], ["word", "n", "class"])

    found = texts.select(F.explode(F.arrays_zip(F.col("others").alias("word"), around("ids").alias("code"))).alias("x")).select("x.*")
    return (found.groupBy("word", "code").agg(F.count("*").alias("times"))
            .groupBy("word").agg(F.sum("times").alias("n"), F.collect_list("code").alias("codes"), F.collect_list("times").alias("times"))
            .mapInArrow(place, "word binary, n long, class int"))


def _steps(pairs: np.ndarray) -> np.ndarray:
    """Smoothed log10 probability of a class after another, less the log10 of its size.

    With the log10 of a word's count, it gives the word's probability. New words have
    a class of their own; what follows them is as likely as anywhere."""
    table = pairs + 0.5
    table[CLASSES] += pairs.sum(axis=0)
    return np.log10(table / table.sum(axis=1, keepdims=True)) - np.log10(np.maximum(pairs.sum(axis=0), 1))


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                    clustered_words: int | None = FREQUENT) -> DataFrame:
    """One row per document with the log10 probability of its text and end.

    The model learns from the documents for which ``held_out`` is false. Words
    are parted by ASCII white space, A-Z in lower case; a null or empty text is
    an end only. Columns: the id, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (words one by
    one, each count half a time more than seen) and ``score`` (the class
    model). Repeated rows are scored each for itself. Other columns are left
    out. Without training texts, all words are equally likely.

    About ``clustered_words`` of the most frequent words, of up to 100 bytes each, take part in every round
    of the clustering; each other word gets its class afterwards. With None, all
    words take part, however many and long they are; then every task holds the whole vocabulary.
    """
    bounded_batches(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"))
    counts = checkpointed(count_tokens(rows.where(~F.col("held_out"))))
    all_n, all_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = frequent_words(counts, clustered_words)
    seen = np.array([n for _, n in top], float)
    number = _numbering(context.broadcast(pa.array([word for word, _ in top], pa.binary())))
    numbered = checkpointed(rows.select("id", "held_out", number("text").alias("t")).select("id", "held_out", "t.*", F.monotonically_increasing_id().alias("row")))
    training = numbered.where(~F.col("held_out"))

    # The last number is that of all other words, the last class that of words without one.
    classes = context.broadcast(np.append(cluster_words(training, len(top)) if top else np.empty(0, np.int64), CLASSES))
    pairs = _pairs(training.select("ids"), lambda texts: classes.value[_joined(texts)], KINDS)
    others = (numbered.select("row", F.posexplode("others").alias("at", "word")).join(place_other_words(training, classes, pairs), "word", "left")
              .groupBy("row").agg(F.collect_list(F.col("at").cast("long") * KINDS + F.coalesce("class", F.lit(CLASSES))).alias("codes"), F.count("n").alias("known"),
                                  F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("base"), F.sum(F.log10("n")).alias("logs")))
    logs = context.broadcast(np.log10([np.append(seen + 0.5, 1), np.append(seen, 1)]))

    @F.pandas_udf("n_tokens long, n_known long, base double, logs double, classes binary")
    def looked_up(texts: pd.Series) -> pd.DataFrame:
        ids, sizes = _joined(texts), texts.map(len).to_numpy() // 4
        ends, own = np.cumsum(sizes), classes.value[ids].astype(np.uint8)
        total = lambda values: np.add.reduceat(values, ends - sizes)
        return pd.DataFrame({"n_tokens": sizes, "n_known": total((ids < len(classes.value) - 1).astype(np.int64)), "base": total(logs.value[0][ids]),
                             "logs": total(logs.value[1][ids]), "classes": [own[a:b].tobytes() for a, b in zip(ends - sizes, ends)]})

    @F.pandas_udf("binary")
    def filled(texts: pd.Series, codes: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, codes):
            if found is not None:
                own = np.frombuffer(text, np.uint8).copy()
                own[own == CLASSES] = np.sort(found) % KINDS
                text = own.tobytes()
            out.append(text)
        return pd.Series(out)

    sum_of = lambda name, other: (F.col(f"t.{name}") + F.coalesce(other, F.lit(0))).alias(name)
    classed = checkpointed(numbered.select("row", "id", "held_out", looked_up("ids").alias("t")).join(others, "row", "left").select(
        "id", "held_out", "t.n_tokens", sum_of("n_known", "known"), sum_of("base", others["base"]), sum_of("logs", others["logs"]), filled("t.classes", "codes").alias("classes")))
    pairs = _pairs(classed.where(~F.col("held_out")).select("classes"), lambda texts: _joined(texts, np.uint8), KINDS)
    steps = context.broadcast(_steps(pairs))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        own, sizes = _joined(texts, np.uint8), texts.map(len).to_numpy()
        return pd.Series(np.add.reduceat(steps.value[np.roll(own, 1), own], np.cumsum(sizes) - sizes))

    base_size = float(np.log10(all_n + 0.5 * (all_words + 1)))
    return classed.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(all_n).cast("long").alias("train_tokens"),
                          (F.col("base") - F.col("n_tokens") * base_size).alias("base_score"), (F.col("logs") + score("classes")).alias("score"))


def run_language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by a checksum of the id, is held out of training."""
    number = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return score_documents(read_table(spark, tables_dir, "documents"), number % 5 == 1)
