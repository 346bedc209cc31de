"""Licences that documents mention or contain, recognised sentence by sentence.

A text is cut into sentences.  A normalised sentence that matches a known
licence sentence becomes its identifier.  Ordered rules then look for their
sequence of identifiers; the first rule that matches takes them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kedai.llm.batches import by_size, texts
from kedai.session import ship_package

_GPL = r"(?:.* )?(?:under|of) the gnu general public license(?: as published by the free software foundation)?(?: either)? version "
_GPL_END = r"(?: of the license)?(?: as published by the free software foundation)?"
_CC = r"(?:.* )?(?:under (?:a |the )?|of this )"
_NC, _SA, _ND = r"non ?commercial", r"share ?alike", r"no ?deriv(?:ative)?s"
#: What may follow a licence's name: where to read it, or what it is also called.
_SEE = r"(?: the license)?(?: (?:see|which|in the|that can be|as found|cc by|cc0) .*)?"
_CC_END = r"(?: \d\.\d)?(?: international| unported| generic)?(?: public)?(?: license)?(?: public license)?" + _SEE
_UNDER = r"(?:.* )?(?:licen[sc]ed|released|distributed|available|published|provided|is|are) under (?:the |an? )?(?:terms (?:and conditions )?of )?(?:the )?"
_V = r" ?(?:version |v)?"
_NAME_END = r"(?: only)?(?: license)?" + _SEE

#: Identifier and pattern of licence sentences, which are in lower case without punctuation but for dots in numbers.
SENTENCES: tuple[tuple[str, str], ...] = (
    ("SpdxTag", r"spdx license identifier .+"),
    ("MitRef", r"(?:.* )?(?:under|by|uses) (?:the )?(?:terms of the )?mit license" + _SEE + "|" + _UNDER + r"(?:mit|expat)" + _NAME_END),
    ("MitGrant", r"permission is hereby granted free of charge to any person obtaining a copy of this software.*"),
    ("MitNotice", r"the above copyright notice and this permission notice shall be included in all copies.*"),
    ("MitWarranty", r"the software is provided as is without warranty of any kind.*"),
    ("IscGrant", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided .*"),
    ("ZeroBsdGrant", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("IscRef", _UNDER + r"isc" + _NAME_END),
    ("ApacheTitle2", r"apache license version 2\.0 january 2004.*"),
    ("ApacheRef2", r"(?:.* )?under the apache license version 2(?:\.0)?" + _SEE + "|" + _UNDER + r"apache(?: software)?(?: license)?" + _V + r"2(?:\.0)?" + _NAME_END),
    ("BsdGrant", r"redistribution and use in source and binary forms with or without modification are permitted.*"),
    ("BsdSource", r"(?:1 )?redistributions of source code must retain the above copyright notice.*"),
    ("BsdBinary", r"(?:2 )?redistributions in binary form must reproduce the above copyright notice.*"),
    ("BsdEndorse", r"(?:3 )?neither the name of .* may be used to endorse or promote products.*"),
    ("BsdRef2", _UNDER + r"(?:(?:simplified )?bsd 2 clause|2 clause bsd)" + _NAME_END),
    ("BsdRef3", _UNDER + r"(?:(?:new |modified )?bsd 3 clause|3 clause bsd)" + _NAME_END),
    ("GplTitle2", r"gnu general public license version 2 june 1991.*"),
    ("GplTitle3", r"gnu general public license version 3 29 june 2007.*"),
    ("GplLater2", _UNDER + r"(?:gnu )?gpl" + _V + r"2(?:\.0)? or later" + _NAME_END),
    ("GplLater3", _UNDER + r"(?:gnu )?gpl" + _V + r"3(?:\.0)? or later" + _NAME_END),
    ("GplRef2", _GPL + r"2(?:\.0)?" + _GPL_END + _SEE + "|" + _UNDER + r"(?:gnu )?gpl" + _V + r"2(?:\.0)?" + _NAME_END),
    ("GplRef3", _GPL + r"3(?:\.0)?" + _GPL_END + _SEE + "|" + _UNDER + r"(?:gnu )?gpl" + _V + r"3(?:\.0)?" + _NAME_END),
    ("OrLater", r"(?:or )?(?:at your option )?any later version"),
    ("LgplRef", r"(?:.* )?(?:under|of) the gnu (?:lesser|library) general public license.*|" + _UNDER + r"(?:gnu )?lgpl.*"),
    # The GPL's own text names the Affero licence in its terms on combined works.
    ("AgplRef", r"(?!.*(?:link or combine any covered work|special requirements of) )(?:.* )?(?:under|of) the gnu affero general public license.*|" + _UNDER + r"(?:gnu )?agpl.*"),
    ("MplRef2", r"(?:.* )?(?:subject to the terms of|under) the mozilla public license (?:v|version )?\.? ?2\.0" + _SEE + "|" + _UNDER + r"mpl" + _V + r"2(?:\.0)?" + _NAME_END),
    ("EplRef1", _UNDER + r"(?:eclipse public license|epl)" + _V + r"1\.0" + _NAME_END),
    ("EplRef2", _UNDER + r"(?:eclipse public license|epl)" + _V + r"2(?:\.0)?" + _NAME_END),
    ("BoostRef", _UNDER + r"boost software license(?: version 1\.0)?" + _SEE),
    ("BoostGrant", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation.*"),
    ("ZlibGrant", r"permission is granted to anyone to use this software for any purpose including commercial applications.*"),
    ("ZlibRef", _UNDER + r"zlib(?: libpng)?" + _NAME_END),
    ("Cc0Waiver", r"to the extent possible under law .* waived all copyright and related or neighboring rights to .*"),
    ("Cc0Ref", _CC + r"(?:cc0|creative commons (?:cc0|zero))(?: v?1\.0)?(?: universal)?(?: public domain dedication)?" + _NAME_END),
    ("CcByNcSaRef", _CC + rf"(?:cc by nc sa|creative commons attribution {_NC} {_SA})" + _CC_END),
    ("CcByNcNdRef", _CC + rf"(?:cc by nc nd|creative commons attribution {_NC} {_ND})" + _CC_END),
    ("CcByNdRef", _CC + rf"(?:cc by nd|creative commons attribution {_ND})" + _CC_END),
    ("CcByNcRef", _CC + rf"(?:cc by nc|creative commons attribution {_NC})" + _CC_END),
    ("CcBySaRef", _CC + rf"(?:cc by sa|creative commons attribution {_SA})" + _CC_END),
    ("CcByRef", _CC + r"(?:cc by|creative commons attribution)" + _CC_END),
    ("PublicDomain", r"this is free and unencumbered software released into the public domain"),
    ("AllRights", r"(?:.* )?all rights reserved"),
)

#: Licence and the identifiers that show it, in this order; earlier rules go first.
RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("BSD-3-Clause", ("BsdGrant", "BsdSource", "BsdBinary", "BsdEndorse")),
    ("BSD-2-Clause", ("BsdGrant", "BsdSource", "BsdBinary")),
    ("MIT", ("MitGrant", "MitNotice", "MitWarranty")),
    ("MIT", ("MitGrant", "MitNotice")),
    ("ISC", ("IscGrant",)),
    ("0BSD", ("ZeroBsdGrant",)),
    # The GPL's own text ends with the notice that it proposes for programs.
    ("GPL-2.0", ("GplTitle2", "GplRef2", "OrLater")),
    ("GPL-3.0", ("GplTitle3", "GplRef3", "OrLater")),
    ("GPL-2.0", ("GplTitle2",)),
    ("GPL-3.0", ("GplTitle3",)),
    ("GPL-2.0-or-later", ("GplLater2",)),
    ("GPL-3.0-or-later", ("GplLater3",)),
    ("GPL-2.0-or-later", ("GplRef2", "OrLater")),
    ("GPL-3.0-or-later", ("GplRef3", "OrLater")),
    ("AGPL-3.0", ("AgplRef",)),
    ("LGPL", ("LgplRef",)),
    ("GPL-2.0", ("GplRef2",)),
    ("GPL-3.0", ("GplRef3",)),
    ("Apache-2.0", ("ApacheTitle2",)),
    ("Apache-2.0", ("ApacheRef2",)),
    ("MIT", ("MitRef",)),
    ("ISC", ("IscRef",)),
    ("BSD-2-Clause", ("BsdRef2",)),
    ("BSD-3-Clause", ("BsdRef3",)),
    ("EPL-1.0", ("EplRef1",)),
    ("EPL-2.0", ("EplRef2",)),
    ("BSL-1.0", ("BoostGrant",)),
    ("BSL-1.0", ("BoostRef",)),
    ("Zlib", ("ZlibGrant",)),
    ("Zlib", ("ZlibRef",)),
    ("CC0-1.0", ("Cc0Waiver",)),
    ("CC0-1.0", ("Cc0Ref",)),
    ("CC-BY-NC-SA", ("CcByNcSaRef",)),
    ("CC-BY-NC-ND", ("CcByNcNdRef",)),
    ("CC-BY-ND", ("CcByNdRef",)),
    ("MPL-2.0", ("MplRef2",)),
    ("CC-BY-NC", ("CcByNcRef",)),
    ("CC-BY-SA", ("CcBySaRef",)),
    ("CC-BY", ("CcByRef",)),
    ("Unlicense", ("PublicDomain",)),
    ("Proprietary", ("AllRights",)),
)

#: Every known sentence has one of these; other sentences need no closer look.
_HINT = re.compile(r"licen[sc]e|permission|redistribution|warranty|copyright|any later version|public domain|rights reserved|cc[ -]by|creative commons|neither the name|released under|cc0", re.I)
#: A sentence that says a licence does not apply.
_DENIED = re.compile(r"\b(?:not|never|no longer|(?:is|are|was)n t)(?! only\b)(?: \w+){0,3} under\b")
#: What starts the lines of a comment.
_MARGIN = re.compile(r"^[ \t]*(?:/?\*+|#+|//+|--|;+)(?=\s)", re.M)
#: Where sentences end.  A line break does so only before a blank line, after a colon or before the start of a licence sentence.
_BREAK = re.compile(
    r"(?<=[.!?])(?<!\bv\.)\s+|(?<=;)\s+(?!\s|(?:either\s+)?version\s)|:\s*\n|\n\s*\n"
    r"|,?\s(?=(?:or\s+)?\(?at\s+your\s+option\)?,?\s+any\s+later)"
    r"|\n(?=[^\w\n]{0,20}(?:spdx\b|copyright (?:\(c\)|©|\d)|(?-i:Licensed|Released|This|Copyright|Permission|Redistributions?)\b))",
    re.I,
)
_KNOWN = [(name, re.compile(pattern)) for name, pattern in SENTENCES]


def normalise(sentence: str) -> str:
    """Lower case, without punctuation other than dots between digits, words separated by single blanks.

    A plus after a version number becomes "or later".
    """
    plain = re.sub(r"(?<=\d)\+(?!\w)", " or later", sentence.lower())
    return " ".join(re.sub(r"(?<!\d)\.|\.(?!\d)|[^\w.]+|_", " ", plain).split())


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the licence sentences in the text, in order."""
    if not _HINT.search(text):
        return []
    found = []
    for sentence in _BREAK.split(_MARGIN.sub("", text)):
        if _HINT.search(sentence):
            plain = normalise(sentence)
            if plain.startswith("spdx license identifier "):
                found.append("Spdx:" + sentence.split(":", 1)[-1].strip().split("\n")[0].strip())
                continue
            name = next((name for name, pattern in _KNOWN if pattern.fullmatch(plain)), None)
            if name and not ("Ref" in name and _DENIED.search(plain)):
                found.append(name)
    return found


def match_rules(ids: list[str]) -> list[str]:
    """Licences of the rules whose identifiers occur in order, each identifier used once."""
    left, licences = list(ids), [i.removeprefix("Spdx:") for i in ids if i.startswith("Spdx:")]
    for licence, wanted in RULES:
        while True:
            at, places = -1, []
            for name in wanted:
                if name not in left[at + 1 :]:
                    break
                at = left.index(name, at + 1)
                places.append(at)
            if len(places) < len(wanted):
                break
            licences.append(licence)
            if places[0] and left[places[0] - 1] == "AllRights":
                # The copyright line above a licence reserves only what the licence does not grant.
                places.append(places[0] - 1)
            left = [name for i, name in enumerate(left) if i not in places]
    return list(dict.fromkeys(licences))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``sentence_ids`` and ``licenses`` of every document; both are empty where there are none, as for null texts."""
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("the text"))
    schema = StructType([source.schema[0], *StructType.fromDDL("sentence_ids array<string>, licenses array<string>")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "the text"):
            ids = [sentence_ids(text) for text in texts(batch, "the text")]
            columns = [pa.array(c, f.type) for c, f in zip((ids, map(match_rules, ids)), list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=arrow)

    return source.mapInArrow(run, schema)
