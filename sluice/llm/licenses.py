"""Finding license notices in texts, reworded or with words put in or left out.

Method: diagonal voting.  Every run of ``GRAM`` words of a text is joined by its hash with the places
of the same run in the notices below.  Matches of one copied passage lie on one diagonal, the
difference between a word's place in the text and in the notice, so they are counted by diagonal.  A
word added or dropped moves the rest to a neighbouring diagonal; neighbours are merged as long as they
go on in the notice, so that another mention of the same words starts a span of its own.  A merged
span is verified by how much of the notice it holds, each place counted once.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.text_columns import ascii_lower

#: Phrases that are a license statement by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Full texts of common licenses, without their title and copyright lines.
MIT_LICENSE = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
BSD_LICENSE = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
ISC_LICENSE = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
ZLIB_LICENSE = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any
damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and
redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use
this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.
"""
#: Wordings of notices by label.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Released under the BSD License",
        BSD_LICENSE,
    ),
    "cc-by": (
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        MIT_LICENSE,
    ),
    "isc": (ISC_LICENSE,),
    "zlib": (ZLIB_LICENSE,),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
}
GRAM = 3
#: Diagonals that differ by up to this many words belong to one copy of a notice.
DRIFT = 3
#: Least share of a notice's word runs that a span must hold.
LEAST_COVER = 0.6
#: What each text brings to the join, so that texts without any match keep a row.
ALWAYS = -1


def _words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of everything outside ASCII, A-Z in lower case."""
    split = F.split(ascii_lower(F.coalesce(text.cast("string"), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(split, "")


def _grams(words: Column) -> Column:
    """``place, gram``: the hash of the ``GRAM`` words from each place on."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (GRAM - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.struct(i.alias("place"), F.xxhash64(w, *(F.get(words, i + k) for k in range(1, GRAM))).alias("gram")))


def notice_grams(spark: SparkSession) -> DataFrame:
    """``gram, notice, label, at, n_grams``: the word runs of every notice, and the row all texts match.

    A run that a notice repeats has no place of its own there and is left out.
    """
    rows = [(label, text) for label, texts in NOTICES.items() for text in texts]
    notices = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "notice int, label string, text string")
    grams = notices.select("notice", "label", F.explode(_grams(_words(F.col("text")))).alias("x"))
    once = grams.groupBy("notice", "label", "x.gram").agg(F.min("x.place").alias("at"), F.count("*").alias("n")).where("n = 1")
    rows = [tuple(r) for r in once.select("gram", "notice", "label", "at").collect()]  # about a thousand, fixed by NOTICES
    sizes = Counter(notice for _, notice, _, _ in rows)
    listed = [(*row, sizes[row[1]]) for row in rows]
    return spark.createDataFrame([*listed, (0, ALWAYS, None, 0, 1)], "gram long, notice int, label string, at int, n_grams int")


def _phrase_places(words: Column) -> Column:
    """``place, label`` of every phrase whose words stand next to each other."""
    found = []
    for phrase, label in PHRASES.items():
        found.append(_one_phrase(words, phrase.split(" "), label))
    return F.concat(*found)


def _one_phrase(words: Column, phrase: list[str], label: str) -> Column:
    def here(i: Column) -> Column:
        match = F.get(words, i) == phrase[0]
        for k, word in enumerate(phrase[1:], 1):
            match = match & (F.get(words, i + k) == word)
        return match

    present = F.size(words) >= len(phrase)
    for word in phrase:
        present = present & F.array_contains(words, word)
    places = F.when(present, F.sequence(F.lit(0), F.size(words) - len(phrase))).otherwise(F.array().cast("array<int>"))
    return F.transform(F.filter(places, here), lambda i: F.named_struct(F.lit("place"), i, F.lit("label"), F.lit(label)))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License statements of every row of ``docs``.

    ``<id_col>, n_words, n_base, first_word, last_word, base_labels, labels, score, notices``: the number
    of places of ``PHRASES``, the smallest and largest of them (in words from 0, null if none), their labels,
    those labels with the ones of verified notices (distinct, sorted, comma-joined), the largest share of a
    notice found (1 where a phrase stands), and the verified spans as ``label, first, last, cover``.

    Null and empty texts have no words and no statements.  Repeated rows get equal results.  An empty
    table gives an empty result.  Other columns are not read.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"))
    always = F.array(F.struct(F.lit(0).alias("place"), F.lit(0).cast("long").alias("gram")))
    # All that needs a text's words is computed before they are spread over rows.
    ready = texts.select(
        "row", "id", F.size("words").cast("long").alias("n_words"), _phrase_places(F.col("words")).alias("phrases"),
        F.concat(always, _grams(F.col("words"))).alias("grams"),
    )
    # Only the row that every text has carries what the text as a whole is like.
    grams = ready.select("row", F.struct("id", "n_words", "phrases").alias("whole"), F.explode("grams").alias("x"))
    notices = F.broadcast(notice_grams(docs.sparkSession))  # about a thousand rows, fixed by NOTICES
    matches = grams.join(notices, F.col("x.gram") == F.col("gram")).select(
        "row", "notice", "label", "n_grams", F.col("x.place").alias("place"), "at", F.when(F.col("notice") == ALWAYS, F.col("whole")).alias("whole")
    )
    notice = ["row", "notice", "label", "n_grams"]
    votes = matches.repartition("row").groupBy(*notice, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.count("*").alias("n"), F.first("whole", ignorenulls=True).alias("whole")
    )
    along = Window.partitionBy("row", "notice").orderBy("first", "diagonal")
    drift = F.abs(F.col("diagonal") - F.lag("diagonal").over(along))
    goes_on = F.col("first") - F.col("diagonal") > F.lag(F.col("last") - F.col("diagonal")).over(along)
    begins = votes.withColumn("begins", F.when((drift <= DRIFT) & goes_on, 0).otherwise(1))
    spans = begins.withColumn("span", F.sum("begins").over(along)).groupBy(*notice, "span").agg(
        F.min("first").alias("first"), (F.max("last") + GRAM - 1).alias("last"), (F.sum("n") / F.col("n_grams")).alias("cover"), F.first("whole", ignorenulls=True).alias("whole")
    )
    verified = F.when((F.col("notice") != ALWAYS) & (F.col("cover") >= LEAST_COVER), F.struct("label", "first", "last", "cover"))
    per_text = spans.groupBy("row").agg(F.first("whole", ignorenulls=True).alias("whole"), F.array_sort(F.collect_list(verified)).alias("notices"))
    per_text = per_text.select(F.col("whole.id").alias(id_col), "whole.n_words", "whole.phrases", "notices")
    places, found = F.transform("phrases", lambda p: p["place"].cast("long")), F.size("phrases") > 0
    base = F.transform("phrases", lambda p: p["label"])
    joined = F.array_sort(F.array_union(base, F.transform("notices", lambda s: s["label"])))
    cover = F.coalesce(F.array_max(F.transform("notices", lambda s: s["cover"])), F.lit(0.0))
    return per_text.select(
        id_col,
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(joined, ",").alias("labels"),
        F.when(found, 1.0).otherwise(cover).alias("score"),
        "notices",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in every document."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"))
