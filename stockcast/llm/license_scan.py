"""License scans by matching marked-up templates against the words of a text.

A template is a license's wording with three kinds of markup: ``[words]`` may be
left out, one side of ``(words|words)`` must stand, and ``{n}`` stands for one to
n words of any kind (a name, a year, a version). A label may have several. Each template is compiled into an automaton over words that accepts
a text only where all of its mandatory wording stands exactly. Texts are first
reduced to lower-case words parted by single blanks, and the automaton runs
only where the template's first mandatory words stand.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short phrases that are counted wherever their words stand side by side.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def notices(license: str) -> tuple[str, ...]:
    """The usual short forms in which a text names its license."""
    return tuple(f"{verb} under [(the|a|an)] [terms [and conditions] of the] {license}" for verb in ("licensed", "released", "distributed", "available", "published", "provided"))


# Wording of common licenses and license notices.
TEMPLATES = {
    "mit-notice": notices("mit [license]"),
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or substantial portions of the software the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and (noninfringement|non infringement) in no event shall {12} be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software",
    "isc": "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies the software is provided as is and {12} (disclaims|disclaim) all warranties with regard to this software including all implied warranties of merchantability and fitness in no event shall {12} be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious action arising out of or in connection with the use or performance of this software",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met [1] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution [[3] all advertising materials mentioning features or use of this software must display the following acknowledgement this product includes software developed by {20}] [[(3|4)] (neither the name of {12} nor the names of {6} may be used|the name of {12} may not be used) to endorse or promote products derived from this software without specific prior written permission] this software is provided by {12} as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage",
    "apache-2.0": notices("apache [software] [license] [version] (2|v2) 0 [license]"),
    "gpl-3.0": notices("(gnu general public license|gnu gpl|gpl) [as published by the free software foundation] [either] [version] (3|v3)"),
    "gpl-notice": "free software you can redistribute it and or modify it under the terms of the gnu [(lesser|library|affero)] general public license (version {2} as published by the free software foundation|as published by the free software foundation [either] version {2} of the license) [or at your option any later version]",
    "mpl-2.0": ("subject to the terms of the mozilla public license v 2 0", *notices("(mozilla public license|mpl) [(version|v)] (2|v2) 0")),
    "cc-by-nc": notices("cc by nc [{1} 0]"),
    "cc-notice": notices("creative commons attribution [{6}] license"),
    "copyright-notice": "copyright [c] {8} all rights reserved",
}

# Maps A-Z to a-z and every ASCII character that is no letter or digit to a blank.
_WORDS = bytes(b if b >= 0x80 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_BLANKS = re.compile(rb"  +")


def compile_template(markup: str) -> tuple[bytes, re.Pattern[bytes]]:
    """The template's first mandatory run of words, and its automaton over words parted by blanks."""
    parts = re.findall(r"[\[\]()|]|\{\d+\}|[^\s\[\]{}()|]+", markup)
    if not parts or not re.match(r"[^\[{(]", parts[0]):
        raise ValueError(f"a template must begin with a mandatory word: {markup!r}")
    out = []
    for part in parts:
        if part == "[":
            out.append("(?:")
        elif part == "]":
            out.append(")?")
        elif part in "(|)":
            out.append("(?:" if part == "(" else part)
        elif part[0] == "{":
            out.append(f"(?:[^ ]+ ){{1,{part[1:-1]}}}?")
        else:
            out.append(re.escape(part) + " ")
    lead = re.match(r"[^\[{(]+", markup)[0].split()
    return f" {' '.join(lead)} ".encode(), re.compile(("(?<= )" + "".join(out)).encode())


def as_words(text: bytes) -> bytes:
    """Lower-case words, each with one blank before and behind it."""
    return _BLANKS.sub(b" ", b" " + text.translate(_WORDS) + b" ")


def _places(text: bytes, phrase: bytes) -> list[int]:
    found, at = [], text.find(phrase)
    while at >= 0:
        found.append(at)
        at = text.find(phrase, at + 1)
    return found


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: dict[str, str | tuple[str, ...]] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """License phrases and matched templates of every text, one row per row of ``docs``.

    Returns the key, ``n_words``, ``n_base`` (places of any phrase), ``first_word``
    and ``last_word`` (the smallest and largest word index at which one starts,
    else NULL), ``base_labels`` (of phrases), ``labels`` (of phrases and
    templates), ``score`` (1 for a matched template, 0.5 for phrases alone,
    else 0) and ``template_words`` (word index of each template's first match).
    NULL and empty texts have no words and empty labels.
    """
    phrase_bytes = [(f" {p} ".encode(), label) for p, label in (PHRASES if phrases is None else phrases).items()]
    compiled = [(label, *compile_template(markup)) for label, wording in (TEMPLATES if templates is None else templates).items()
                for markup in ([wording] if isinstance(wording, str) else wording)]

    def scan_text(value) -> tuple:
        words = as_words(value.as_buffer().to_pybytes()) if value.is_valid else b" "
        places, base = [], set()
        for phrase, label in phrase_bytes:
            if found := _places(words, phrase):
                places += found
                base.add(label)
        matched = {}
        for label, lead, automaton in compiled:
            if lead in words and (match := automaton.search(words)):
                at = words.count(b" ", 0, match.start()) - 1
                matched[label] = min(at, matched.get(label, at))
        index = lambda at: words.count(b" ", 0, at)
        return (words.count(b" ") - 1, len(places), index(min(places)) if places else None, index(max(places)) if places else None,
                ",".join(sorted(base)), ",".join(sorted(base | set(matched))), 1.0 if matched else 0.5 if base else 0.0, list(matched.items()))

    def scan(batches):
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.map_(pa.string(), pa.int64())]
        for batch in batches:
            rows = [scan_text(value) for value in batch.column(1)]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [key, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "template_words"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(scan, f"`{key}` {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, template_words map<string, long>")
