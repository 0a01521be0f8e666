"""License detection by ordered signature rules, in Spark's own functions.

A rule is a pattern over a text's lower-cased words with a keyword that every match holds. A text is only
searched if it speaks of a licence at all, and then only by rules whose keyword it has. Detections are
intervals of words. One that lies inside a detection of equal or higher priority is dropped, so that "GNU
Lesser General Public License" isn't also taken for the GNU General Public License.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.tables import write_step

#: Every phrase that names a licence outright: (label, words).
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: Licences by label: a keyword, and a pattern of their names in words.
LICENSES = {
    "mit": (" mit ", "(?:the )?(?:mit|expat|x11 mit)"),
    "x11": (" x11 ", "(?:the )?x11"),
    "apache": ("apache", "(?:the )?apache(?: software)?"),
    "gpl": ("general public", "(?:the )?(?:gnu )?general public"),
    "gpl-short": ("gpl", "(?:the )?(?:gnu )?gpl ?v?[123]?"),
    "lgpl": ("general public", "(?:the )?(?:gnu )?(?:lesser|library) general public"),
    "lgpl-short": ("lgpl", "(?:the )?(?:gnu )?lgpl ?v?[23]?"),
    "agpl": ("affero", "(?:the )?(?:gnu )?affero general public"),
    "agpl-short": ("agpl", "(?:the )?(?:gnu )?agpl ?v?3?"),
    "gfdl": ("free documentation", "(?:the )?(?:gnu )?free documentation"),
    "mpl": ("mozilla", "(?:the )?mozilla public"),
    "bsd": ("bsd", "(?:the )?(?:new |modified |simplified |[234] clause )?(?:free)?bsd(?: [0234] clause)?"),
    "isc": (" isc ", "(?:the )?isc"),
    "epl": ("eclipse", "(?:the )?eclipse (?:public|distribution)"),
    "eupl": ("european union", "(?:the )?european union public"),
    "cddl": ("common development", "(?:the )?common development and distribution"),
    "cpl": ("common public", "(?:the )?common public"),
    "ipl": ("ibm", "(?:the )?ibm public"),
    "cc-by": ("creative commons", "(?:a |the )?creative commons attribution(?: [1-4] 0)?(?: international| unported)?"),
    "cc-by-sa": ("creative commons", "(?:a |the )?creative commons attribution share ?alike(?: [1-4] 0)?(?: international| unported)?"),
    "cc-by-nc": ("creative commons", "(?:a |the )?creative commons attribution non ?commercial(?: [1-4] 0)?(?: international| unported)?"),
    "cc-by-nd": ("creative commons", "(?:a |the )?creative commons attribution no ?deriv(?:ative)?s(?: [1-4] 0)?(?: international| unported)?"),
    "cc": ("creative commons", "(?:a |the )?creative commons"),
    "artistic": ("artistic", "(?:the )?(?:perl )?artistic"),
    "boost": ("boost", "(?:the )?boost software"),
    "zlib": ("zlib", "(?:the )?zlib(?: libpng)?"),
    "libpng": ("libpng", "(?:the )?libpng"),
    "openssl": ("openssl", "(?:the )?openssl"),
    "python": ("python", "(?:the )?python(?: software foundation)?"),
    "php": (" php ", "(?:the )?php"),
    "ruby": (" ruby ", "(?:the )?ruby"),
    "ofl": ("open font", "(?:the )?(?:sil )?open font"),
    "odbl": ("open database", "(?:the )?open(?: data commons)? open database|(?:the )?open database"),
    "unlicense": ("unlicense", "(?:the )?unlicense"),
    "wtfpl": ("want to public", "(?:the )?do what the f[a-z]* you want to public"),
    "postgresql": ("postgresql", "(?:the )?postgresql"),
    "ncsa": ("ncsa", "(?:the )?(?:university of illinois )?ncsa(?: open source)?"),
    "ms-pl": ("microsoft", "(?:the )?microsoft public"),
    "ms-rl": ("microsoft", "(?:the )?microsoft reciprocal"),
    "upl": ("universal permissive", "(?:the )?universal permissive"),
    "osl": ("open software", "(?:the )?open software"),
    "afl": ("academic free", "(?:the )?academic free"),
    "qpl": ("public", "(?:the )?q public"),
    "sleepycat": ("sleepycat", "(?:the )?sleepycat"),
    "vim": (" vim ", "(?:the )?vim"),
    "tex": ("latex", "(?:the )?latex project public"),
    "sspl": ("server side", "(?:the )?server side public"),
    "bsl": ("business source", "(?:the )?business source"),
}

#: Short names and identifiers: (label, keyword, pattern). A keyword between spaces is a whole word.
SHORT_NAMES = [
    ("mit", " expat ", "(?:the )?expat"), ("mit", " mit 0 ", "mit 0"), ("bsd", " 0bsd ", "0bsd"),
    ("cc0", " cc0 ", "(?:the )?(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "creative commons zero", "(?:the )?creative commons zero(?: v?1 0)?(?: universal)?"),
    ("cc-by", " cc by ", "(?:a |the )?cc by(?: [1-4] [05])?"),
    ("cc-by-sa", " cc by sa ", "(?:a |the )?cc by sa(?: [1-4] [05])?"),
    ("cc-by-nc", " cc by nc ", "(?:a |the )?cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", " cc by nd ", "(?:a |the )?cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", " cc by nc sa ", "(?:a |the )?cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", " cc by nc nd ", "(?:a |the )?cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "creative commons", "(?:a |the )?creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc-nd", "creative commons", "(?:a |the )?creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?(?: international| unported)?"),
    ("gfdl", " gfdl ", "(?:the )?(?:gnu )?gfdl(?: 1 [1-3])?"), ("gfdl", " fdl ", "(?:the )?gnu fdl(?: 1 [1-3])?"),
    ("mpl", " mpl", "(?:the )?mpl ?v?(?:[12](?: [01])?)?"), ("epl", " epl", "(?:the )?epl ?v?(?:[12](?: 0)?)?"),
    ("eupl", " eupl", "(?:the )?eupl ?v?(?:1 [0-2])?"), ("cddl", " cddl", "(?:the )?cddl ?v?(?:1 [01])?"),
    ("cpl", " cpl ", "(?:the )?cpl(?: 1 0)?"), ("ipl", " ipl ", "(?:the )?ipl(?: 1 0)?"),
    ("boost", " bsl 1 0 ", "bsl 1 0"), ("bsl", " busl ", "busl(?: 1 1)?"), ("bsl", " bsl 1 1 ", "bsl 1 1"),
    ("python", " psf ", "(?:the )?psf(?: 2 0)?"), ("ofl", " ofl ", "(?:the )?(?:sil )?ofl(?: 1 [01])?"),
    ("odbl", " odbl ", "(?:the )?odbl(?: v?1 0)?"), ("odc-by", " odc by ", "(?:the )?odc by(?: v?1 0)?"),
    ("odc-by", "open data commons attribution", "(?:the )?open data commons attribution"),
    ("pddl", " pddl ", "(?:the )?pddl(?: 1 0)?"), ("pddl", "public domain dedication and", "(?:the )?(?:open data commons )?public domain dedication and"),
    ("wtfpl", " wtfpl ", "(?:the )?wtfpl"), ("ms-pl", " ms pl ", "(?:the )?ms pl"), ("ms-rl", " ms rl ", "(?:the )?ms rl"),
    ("upl", " upl ", "(?:the )?upl(?: 1 0)?"), ("osl", " osl ", "(?:the )?osl(?: [1-3] [01])?"),
    ("afl", " afl ", "(?:the )?afl(?: [1-3] [0-2])?"), ("qpl", " qpl ", "(?:the )?qpl(?: 1 0)?"),
    ("tex", " lppl ", "(?:the )?lppl(?: 1 [0-3][ac]?)?"), ("sspl", " sspl", "(?:the )?sspl ?v?(?:1(?: 0)?)?"),
    ("cecill", " cecill ", "(?:the )?cecill(?: [bc]| [12] [01])?"), ("apsl", " apsl ", "(?:the )?apsl(?: [12] [0-2])?"),
    ("apsl", "apple public source", "(?:the )?apple public source"), ("cpal", " cpal ", "(?:the )?cpal(?: 1 0)?"),
    ("cpal", "common public attribution", "(?:the )?common public attribution"),
    ("mulan", "mulan", "(?:the )?mulan(?: ?psl| permissive software)(?: ?v?[12](?: 0)?)?"),
    ("blueoak", "blue", "(?:the )?blue ?oak(?: model)?(?: 1 0 0)?"), ("hpnd", " hpnd ", "(?:the )?hpnd"),
    ("w3c", " w3c ", "(?:the )?w3c(?: software(?: notice and)?)?"), ("unicode", " unicode ", "(?:the )?unicode(?: dfs 201[56]| 3 0| v3)?"),
    ("zpl", " zpl ", "(?:the )?zpl(?: [12] [01])?"), ("zpl", "zope public", "(?:the )?zope public"),
    ("elastic", " elastic ", "(?:the )?elastic(?: 2 0)?"), ("curl", " curl ", "(?:the )?curl"), ("beerware", "beer", "(?:the )?beer ?ware"),
]

#: Wording of licence texts and file headers, which need not name the licence: (label, keyword, pattern).
WORDINGS = [
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: the software)?(?: to deal in the software without restriction)?(?! to deal with)"),
    ("mit", "the above copyright notice and this permission notice", "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software"),
    ("ncsa", "to deal with the software", "to deal with the software without restriction"),
    ("boost", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("unicode", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files"),
    ("bsd", "redistribution and use in source", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions of source code", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistributions in binary form", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "endorse or promote products", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("isc", "permission to use copy modify", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided"),
    ("bsd", "permission to use copy modify", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("hpnd", "permission to use copy modify", "permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose"),
    ("postgresql", "without a written agreement", "for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "permission is granted to anyone", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("zlib", "the origin of this software", "the origin of this software must not be misrepresented"),
    ("apache", "each contributor hereby grants", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable (?:except as stated in this section )?(?:copyright|patent) licen[sc]e"),
    ("apache", "apache org licenses", "(?:www )?apache org licenses license 2 0"),
    ("gpl", "gnu org licenses", "(?:www )?gnu org licenses (?:old licenses )?gpl(?: [123] 0)?"),
    ("lgpl", "gnu org licenses", "(?:www )?gnu org licenses (?:old licenses )?lgpl(?: [23] [01])?"),
    ("agpl", "gnu org licenses", "(?:www )?gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu org licenses", "(?:www )?gnu org licenses fdl(?: 1 [1-3])?"),
    ("gfdl", "invariant sections", "with no invariant sections(?: with)? no front cover texts and(?: with)? no back cover texts"),
    ("agpl", "remote network interaction", "remote network interaction use with the gnu general public license"),
    ("mpl", "this source code form is subject", "this source code form is subject to the terms of the mozilla public license"),
    ("mpl", "mozilla org mpl", "(?:www )?mozilla org mpl(?: [12] [01])?"),
    ("epl", "this program and the accompanying materials", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("epl", "eclipse org legal epl", "(?:www )?eclipse org legal epl [v0-9]+(?: 0)?"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the f", "(?:you )?just do what the f[a-z]* you want to"),
    ("cc0", "the person who associated a work", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc0", "publicdomain zero", "creativecommons org publicdomain zero 1 0"),
    *((f"cc-{kind.replace(' ', '-')}", "creativecommons org licenses", f"creativecommons org licenses {kind} [1-4] [05]")
      for kind in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd")),
    ("artistic", "the copyright holder maintains some semblance", "the copyright holder maintains some semblance of artistic control"),
    ("sspl", "offering the program as a service", "offering the program as a service"),
    ("elastic", "hosted or managed service", "you may not provide the software to third parties as a hosted or managed service"),
    ("bsl", "make non production use", "the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("beerware", "buy me a beer", "you can buy me a beer in return"),
    ("openssl", "for use in the openssl toolkit", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("vim", "unmodified copies of vim", "there are no restrictions on distributing unmodified copies of vim"),
    ("python", "psf hereby grants", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
]

#: How texts speak of a licence: (priority, confidence, pattern around the name). Higher priorities win.
FORMS = [
    (4, 0.99, "spdx license identifier {name}(?: license)?(?: [0-9])*(?: only| or later)?"),
    (3, 0.95, "(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the )?(?:terms (?:and conditions )?of )?{name}(?: licen[sc]e)?"),
    (3, 0.9, "subject to (?:the )?(?:terms (?:and conditions )?of )?{name} licen[sc]e"),
    (2, 0.85, "{name} licen[sc]e(?: version| v)? [0-9]+(?: [0-9]+)*"),
    (2, 0.8, "(?:copy|terms|text|conditions) of {name} licen[sc]e"),
    (1, 0.7, "{name} licen[sc]e"),
]

#: Licences whose names are words of ordinary texts, or of other things; only "licence" behind them tells.
ORDINARY_NAMES = {"artistic", "boost", "elastic", "php", "python", "ruby", "tex", "unicode", "vim", "w3c", "x11", "curl", "openssl",
                  "postgresql", "blueoak", "mulan", "mit", "isc", "ncsa", "zlib", "libpng", "cc"}

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Every form and wording holds one of these, in any case.
_GATE = (r"(?i)licen[sc]|permission|redistribution|misrepresented|unencumbered|creativecommons|mozilla\.org|eclipse\.org"
         r"|(?:released|distributed|published|available|provided)[^0-9a-z]+under|what[^0-9a-z]+the[^0-9a-z]+f"
         r"|cover[^0-9a-z]+texts|public[^0-9a-z]+domain|remote[^0-9a-z]+network|semblance|as[^0-9a-z]+a[^0-9a-z]+service|managed[^0-9a-z]+service"
         r"|me[^0-9a-z]+a[^0-9a-z]+beer|openssl|copies[^0-9a-z]+of[^0-9a-z]+vim|written[^0-9a-z]+agreement|the[^0-9a-z]+software[^0-9a-z]+without")
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A signature: ``base`` marks the outright phrases, whose places are counted even when dropped."""

    number: int
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float
    base: bool


def signature_rules() -> list[Rule]:
    """The phrases, the wordings, then every form of every licence's names. A label's short forms count as the label."""
    found = [(label, words, f"(?<= ){words}(?= )", 0, 0.6, True) for label, words in PHRASES]
    found += [(label, keyword, f"(?<= ){words}(?= )", 3, 0.95, False) for label, keyword, words in WORDINGS]
    names = [(label.removesuffix("-short"), *rest) for label, rest in LICENSES.items()]
    for label, keyword, name in names + SHORT_NAMES:
        for priority, confidence, form in FORMS:
            if label in ORDINARY_NAMES:
                form = form.replace("{name}(?: licen[sc]e)?", "{name} licen[sc]e")
            found.append((label, keyword, f"(?<= ){form.format(name=f'(?:{name})')}(?= )", priority, confidence, False))
    return [Rule(number, *rule) for number, rule in enumerate(found)]


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, n_words, n_base, first_word, last_word, base_labels, labels, score) for each document.

    Words are runs of letters, digits and anything beyond ASCII, with A-Z lower-cased. n_base counts the
    places of the outright phrases; first_word and last_word are the first words of the earliest and the last
    of them, counted from 0, or null. score is the confidence of the surest detection, 0 without one. A null
    text has no words and empty labels. Rows that repeat an id count as one document each time.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    documents = docs.select(F.col(id_column).cast("long").alias("id"), F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"),
                            F.xxhash64(text).alias("content"))
    found = write_step(_verdicts(_detections(docs.where(text.rlike(_GATE)).select(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("content"), text.alias("text")))))
    return documents.join(found, ["id", "content"], "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def _detections(texts: DataFrame) -> DataFrame:
    """One row per match: the rule's fields, and the words at which the match starts and ends."""
    by_keyword: dict[str, list[dict]] = {}
    for rule in signature_rules():
        by_keyword.setdefault(rule.keyword, []).append(rule._asdict())
    groups = F.from_json(F.lit(json.dumps([{"keyword": keyword, "rules": rules} for keyword, rules in by_keyword.items()])),
                         "array<struct<keyword:string,rules:array<struct<number:int,label:string,keyword:string,"
                         "pattern:string,priority:int,confidence:double,base:boolean>>>>")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate("text", _UPPER, _LOWER), _SEPARATORS, " ")), F.lit(" "))
    by_rule = (texts.distinct().select("id", "content", words.alias("words"))
               .withColumn("rule", F.explode(F.flatten(F.transform(
                   F.filter(groups, lambda group: F.contains(F.col("words"), group["keyword"])), lambda group: group["rules"]))))
               .select("id", "content", "rule", F.split("words", F.col("rule.pattern"), -1).alias("between"),
                       F.regexp_extract_all("words", F.col("rule.pattern"), F.lit(0)).alias("matches"))
               .where(F.size("matches") > 0))
    counted = by_rule.select("id", "content", "rule", F.posexplode(F.arrays_zip(
        F.transform(F.slice("between", 1, F.size("matches")), lambda part: _spaces(part) - 1).alias("gap"),
        F.transform("matches", lambda match: _spaces(match) + 1).alias("size"))).alias("place", "match"))
    so_far = Window.partitionBy("id", "content", "rule.number").orderBy("place")
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(so_far)
    return counted.select("id", "content", "rule.*", end.alias("end"), (end - F.col("match.size")).alias("start"))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _verdicts(detections: DataFrame) -> DataFrame:
    """Drop detections inside others of equal or higher priority, and sum up what is left per document."""
    before = (Window.partitionBy("id", "content").orderBy("start", F.desc("end"), F.desc("priority"), "number")
              .rowsBetween(Window.unboundedPreceding, -1))
    wider = F.lit(False)
    for priority in sorted({form[0] for form in FORMS} | {0}):
        reach = F.max(F.when(F.col("priority") >= priority, F.col("end"))).over(before)
        wider = wider | ((F.col("priority") == priority) & F.coalesce(reach >= F.col("end"), F.lit(False)))
    kept = F.col("base") | ~F.col("inside")
    labels = lambda keep: F.array_join(F.array_sort(F.collect_set(F.when(keep, F.col("label")))), ",")
    return detections.withColumn("inside", wider).groupBy("id", "content").agg(
        F.count_if("base").alias("n_base"),
        F.min(F.when(F.col("base"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(kept).alias("labels"),
        F.max(F.when(kept, F.col("confidence"))).alias("score"))
