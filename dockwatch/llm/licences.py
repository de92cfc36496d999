"""Find licence notices and licence texts in documents.

A text is read as lower-case words, whatever its lines and punctuation, and
its passages are compared with templates by the Dice coefficient of their word
bigrams. A passage can only be that similar if it has most of a template's
bigrams close together, so few passages are ever compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.common import table, with_computed

MIN_DICE = 0.8
#: Licence -> the notices by which texts are put under it.
NOTICES = {
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "all-rights-reserved": ["All rights reserved."],
}
WORDS = "array_remove(split(regexp_replace(lower({0}), '[^\\\\p{{L}}\\\\p{{N}}.]+|[.](?![\\\\p{{N}}])', ' '), ' +'), '')"
#: Bigram number ``{0}`` of a text, from zero.
BIGRAM = "concat(words[{0}], ' ', words[{0} + 1])"


def licence_templates() -> dict[str, list[str]]:
    """Licence -> its notices and, where ``licence_texts`` has it, its full text."""
    found = {licence: list(texts) for licence, texts in NOTICES.items()}
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        found.setdefault(path.stem, []).append(path.read_text())
    return found


def template_bigrams(spark: SparkSession, templates: Mapping[str, list[str]]) -> list[tuple[str, list[str]]]:
    """(licence, bigrams with repeats) of each template, normalised like documents."""
    rows = spark.createDataFrame([(name, text) for name, texts in templates.items() for text in texts], "licence string, text string")
    worded = rows.select("licence", F.expr(WORDS.format("text")).alias("words")).where("size(words) > 1")
    return [(licence, [f"{a} {b}" for a, b in zip(words, words[1:])]) for licence, words in worded.collect()]


def one_of(bigrams: Iterable[str]) -> str:
    """SQL list of bigrams, which hold nothing but letters, digits, dots and a blank."""
    return "(" + ", ".join(f"'{b}'" for b in sorted(set(bigrams))) + ")"


def similar_passages(at: str, licence: str, bigrams: list[str], min_dice: float) -> Column:
    """Passages that are similar to one template, from the places ``at`` of its bigrams in a text."""
    length, distinct = len(bigrams), len(set(bigrams))
    # what is similar enough has this many of the template's bigrams
    needed = math.ceil(distinct * min_dice / (2 - min_dice) - 1e-9)
    dense = f"filter(sequence(0, size({at}) - {needed}), j -> {at}[j + {needed - 1}] - {at}[j] < {length})"
    # read place by place: slice() copies the whole array each time
    reach = f"transform(sequence(j, least(j + {length}, size({at})) - 1), k -> {at}[k])"
    places = f"filter({reach}, q -> q < {at}[j] + {length})"
    shared = f"size(array_distinct(transform(p, q -> {BIGRAM.format('q')})))"
    own = f"size(array_distinct(transform(sequence(p[0], p[size(p) - 1]), q -> {BIGRAM.format('q')})))"
    rank = f"struct({shared} as shared, 2D * {shared} / ({own} + {distinct}) as dice, '{licence}' as licence)"
    passage = f"transform(array({places}), p -> struct(p[0] as first, {rank} as rank, p[size(p) - 1] as last))[0]"
    return F.expr(f"if(size({at}) < {needed}, array(), filter(transform({dense}, j -> {passage}), x -> x.rank.dice >= {min_dice}D))")


def licence_notices(docs: DataFrame, templates: Mapping[str, list[str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """(doc_id, first_word, n_words, licence, dice, notice): the passages of each text that are licence notices or texts.

    A passage starts with a bigram of the template, has as many words as the
    template at most, and ends with the last bigram of the template in that
    reach. Passages are taken from left to right; one that overlaps the last one
    replaces it if it has more words in common with its template, or as many and
    is nearer to it, and is dropped if not. ``notice`` has the passage's words as
    compared, which are numbered from zero. A null or empty text gives no row;
    repeated documents give repeated rows.
    """
    known = template_bigrams(docs.sparkSession, licence_templates() if templates is None else templates)
    if not known:
        raise ValueError("no template has two words or more")
    worded = with_computed(docs.select("doc_id", "text").where("text is not null"), words=F.expr(WORDS.format("text"))).where("size(words) > 1")
    anywhere = one_of(b for _, bigrams in known for b in bigrams)
    hits = F.expr(f"filter(sequence(0, size(words) - 2), i -> {BIGRAM.format('i')} in {anywhere})")
    met = with_computed(worded.select("doc_id", "words"), hits=hits).where("size(hits) > 0")
    places = {f"at{n}": F.expr(f"filter(hits, i -> {BIGRAM.format('i')} in {one_of(b)})") for n, (_, b) in enumerate(known)}
    passages = [similar_passages(f"at{n}", licence, bigrams, min_dice) for n, (licence, bigrams) in enumerate(known)]
    found = with_computed(with_computed(met, **places), passages=F.array_sort(F.concat(*passages))).where("size(passages) > 0")
    # from left to right; the numbers of settled passages are kept as text, as Spark copies what an aggregate holds at every step
    settled = F.expr(
        "aggregate(slice(sequence(0, size(passages) - 1), 2, size(passages)), struct('' as kept, 0 as best),"
        " (s, k) -> case when passages[k].first > passages[s.best].last + 1 then struct(concat(s.kept, s.best, ',') as kept, k as best)"
        " when passages[k].rank > passages[s.best].rank then struct(s.kept as kept, k as best) else s end,"
        " s -> transform(split(concat(s.kept, s.best), ','), k -> passages[cast(k as int)]))"
    )
    notices = F.expr(
        "transform(settled, x -> struct(x.first as first_word, x.last - x.first + 2 as n_words, x.rank.licence as licence, x.rank.dice as dice,"
        " array_join(transform(sequence(x.first, x.last + 1), k -> words[k]), ' ') as notice))"
    )
    return with_computed(found, settled=settled).select("doc_id", F.inline(notices))


def licence_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and texts in all documents."""
    return licence_notices(table(spark, tables_dir, "documents"))
