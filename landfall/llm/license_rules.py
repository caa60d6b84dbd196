"""Detection rules for common licenses, ordered from the strongest evidence to the weakest.

Patterns match lowercase text without punctuation, so "GPL-2.0" is matched as "gpl 2 0".
"""

from landfall.llm.licenses import Rule

_LICENSE = "licen[cs]e"
_OFFERED = "(?:licen[cs]ed|released|distributed|available|published)"
_UNDER = f"{_OFFERED} under (?:the terms of )?(?:an? |the )?"
_VERSION = "(?:version |v ?)?"
_CC_VERSION = r"(?: \d \d)?"
_NONCOMMERCIAL = "non ?commercial"
_SHARE_ALIKE = "share ?alike"
_NO_DERIVATIVES = "no ?deriv(?:s|atives|ative works)"
_BY_THE_FOUNDATION = "as published by the free software foundation (?:either )?version"

# False positives: wording that names a license without granting it.
_DISCLAIMERS = (
    (None, "not (?:licen[cs]ed|released|distributed|available) under(?: [^ ]+){1,3}"),
    (None, "no longer (?:licen[cs]ed|released|distributed) under(?: [^ ]+){1,3}"),
    (
        None,
        "compatible with the (?:gnu )?(?:general public license|[al]?gpl|mit|apache|bsd)",
    ),
    (
        None,
        "incompatible with the (?:gnu )?(?:general public license|[al]?gpl|mit|apache|bsd)",
    ),
    (None, "(?:[al]?gpl|mit|bsd|apache) compatible"),
    (None, "not (?:yet )?in the public domain"),
    (None, "public domain (?:names?|servers?|suffix)"),
    (None, "(?:sent|send|put on|added to|copied in) cc by"),
    (None, "(?:bcc|to) (?:and|or) cc by"),
    (None, f"(?:driving|fishing|hunting|marriage|liquor) {_LICENSE} agreement"),
)

# Excerpts from license texts and their standard notices, plus SPDX identifiers.
_NOTICES = (
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this"
        " software",
    ),
    (
        "mit",
        "the above copyright notice and this permission notice shall be included in all copies",
    ),
    (
        "isc",
        "permission to use copy modify and (?:or )?distribute this software for any purpose"
        " with or without fee",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are"
        " permitted",
    ),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice"),
    (
        "bsd-3-clause",
        "nor the names of (?:its|their) contributors may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "all advertising materials mentioning features or use of this software must display",
    ),
    ("apache-2.0", "apache license version 2 0 january 2004"),
    (
        "apache-2.0",
        "apache license version 2 0 the license you may not use this file except in compliance",
    ),
    (
        "apache-2.0",
        "licensed to the apache software foundation asf under one or more contributor license",
    ),
    ("gpl-2.0", f"gnu general public license {_BY_THE_FOUNDATION} 2"),
    ("gpl-3.0", f"gnu general public license {_BY_THE_FOUNDATION} 3"),
    ("gpl-2.0", "gnu general public license version 2 june 1991"),
    ("gpl-3.0", "gnu general public license version 3 29 june 2007"),
    ("gpl", "you should have received a copy of the gnu general public license"),
    ("lgpl-2.0", f"gnu library general public license {_BY_THE_FOUNDATION} 2"),
    ("lgpl-2.1", f"gnu lesser general public license {_BY_THE_FOUNDATION} 2 1"),
    ("lgpl-3.0", f"gnu lesser general public license {_BY_THE_FOUNDATION} 3"),
    (
        "lgpl",
        "you should have received a copy of the gnu (?:lesser|library) general public license",
    ),
    ("agpl-3.0", f"gnu affero general public license {_BY_THE_FOUNDATION} 3"),
    (
        "agpl",
        "you should have received a copy of the gnu affero general public license",
    ),
    (
        "gfdl",
        "permission is granted to copy distribute and or modify this document under the terms"
        " of the gnu",
    ),
    ("gfdl", "with no invariant sections no front cover texts and no back cover texts"),
    (
        "mpl-2.0",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    (
        "mpl-1.1",
        "the contents of this file are subject to the mozilla public license version 1 1",
    ),
    (
        "cddl",
        "the contents of this file are subject to the terms of the common development and"
        " distribution",
    ),
    (
        "zlib",
        "the origin of this software must not be misrepresented you must not claim that you wrote",
    ),
    (
        "bsl-1.0",
        "permission is hereby granted free of charge to any person or organization obtaining a"
        " copy",
    ),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0", "has waived all copyright and related or neighbou?ring rights"),
    (
        "cc0",
        "dedicated all copyright and related and neighbou?ring rights to this software to the"
        " public domain",
    ),
    (
        "ofl",
        "permission is hereby granted free of charge to any person obtaining a copy of the font"
        " software",
    ),
    (
        "beerware",
        "as long as you retain this notice you can do whatever you want with this stuff",
    ),
    (
        "postgresql",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "fsf-all-permissive",
        "copying and distribution of this file with or without modification are permitted in"
        " any medium",
    ),
    ("artistic", "under the same terms as perl(?: 5)? itself"),
    (
        "ogl",
        "contains public sector information licensed under the open government licence",
    ),
    (
        "proprietary",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
    (
        "reserved",
        "no part of this (?:book|publication|work|document) may be reproduced",
    ),
    (
        "reserved",
        "this material may not be published broadcast rewritten or redistributed",
    ),
    ("mit", "spdx license identifier mit(?! 0)"),
    ("mit-0", "spdx license identifier mit 0"),
    ("isc", "spdx license identifier isc"),
    ("0bsd", "spdx license identifier 0bsd"),
    ("bsd-2-clause", "spdx license identifier bsd 2 clause"),
    ("bsd-3-clause", "spdx license identifier bsd 3 clause"),
    ("apache-2.0", "spdx license identifier apache 2 0"),
    ("gpl-2.0", "spdx license identifier gpl 2 0"),
    ("gpl-3.0", "spdx license identifier gpl 3 0"),
    ("lgpl-2.1", "spdx license identifier lgpl 2 1"),
    ("lgpl-3.0", "spdx license identifier lgpl 3 0"),
    ("agpl-3.0", "spdx license identifier agpl 3 0"),
    ("mpl-2.0", "spdx license identifier mpl 2 0"),
    ("epl-1.0", "spdx license identifier epl 1 0"),
    ("epl-2.0", "spdx license identifier epl 2 0"),
    ("bsl-1.0", "spdx license identifier bsl 1 0"),
    ("busl", "spdx license identifier busl 1 1"),
    ("zlib", "spdx license identifier zlib"),
    ("unlicense", "spdx license identifier unlicense"),
    ("cc0", "spdx license identifier cc0 1 0"),
)

# URLs of the published license texts.
_LICENSE_URLS = (
    ("cc-by", r"creativecommons org licenses by \d \d"),
    ("cc-by-sa", r"creativecommons org licenses by sa \d \d"),
    ("cc-by-nd", r"creativecommons org licenses by nd \d \d"),
    ("cc-by-nc", r"creativecommons org licenses by nc \d \d"),
    ("cc-by-nc-sa", r"creativecommons org licenses by nc sa \d \d"),
    ("cc-by-nc-nd", r"creativecommons org licenses by nc nd \d \d"),
    ("cc0", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons org publicdomain mark"),
    ("apache-2.0", "apache org licenses license 2 0"),
    ("mit", "opensource org licenses? mit"),
    ("bsd-2-clause", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource org licenses? isc"),
    ("gpl", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu org licenses gpl 3 0"),
    ("lgpl", "gnu org licenses (?:old licenses )?lgpl"),
    ("agpl", "gnu org licenses agpl"),
    ("gfdl", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost org license 1 0"),
    ("unlicense", "unlicense org"),
    ("odbl", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons org licenses pddl"),
    ("ofl", "scripts sil org ofl"),
    ("wtfpl", "wtfpl net"),
)

# License names. A longer match suppresses any shorter match that it contains.
_NAMES = (
    ("cc-by", f"creative commons attribution{_CC_VERSION}"),
    ("cc-by-sa", f"creative commons attribution {_SHARE_ALIKE}{_CC_VERSION}"),
    ("cc-by-nd", f"creative commons attribution {_NO_DERIVATIVES}{_CC_VERSION}"),
    ("cc-by-nc", f"creative commons attribution {_NONCOMMERCIAL}{_CC_VERSION}"),
    (
        "cc-by-nc-sa",
        f"creative commons attribution {_NONCOMMERCIAL} {_SHARE_ALIKE}{_CC_VERSION}",
    ),
    (
        "cc-by-nc-nd",
        f"creative commons attribution {_NONCOMMERCIAL} {_NO_DERIVATIVES}{_CC_VERSION}",
    ),
    ("cc-by", r"cc by \d \d"),
    ("cc-by-sa", f"cc by sa{_CC_VERSION}"),
    ("cc-by-nd", f"cc by nd{_CC_VERSION}"),
    ("cc-by-nc", f"cc by nc{_CC_VERSION}"),
    ("cc-by-nc-sa", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc-nd", f"cc by nc nd{_CC_VERSION}"),
    ("cc-by", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nd", "creative commons namensnennung keine bearbeitung(?:en)?"),
    ("cc-by-nc", "creative commons namensnennung nicht ?kommerziell"),
    ("cc-by", "creative commons paternité"),
    ("cc-by-sa", "creative commons attribution partage dans les mêmes conditions"),
    ("cc-by-nd", "creative commons attribution pas de modification"),
    ("cc-by-nc", "creative commons attribution pas d utilisation commerciale"),
    ("cc-by", "creative commons (?:atribución|reconocimiento)"),
    ("cc-by-sa", "creative commons (?:atribución|reconocimiento) compartir ?igual"),
    (
        "cc-by-nd",
        "creative commons (?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?",
    ),
    ("cc-by-nc", "creative commons (?:atribución|reconocimiento) no ?comercial"),
    ("cc0", "cc0 1 0(?: universal)?"),
    ("cc0", "creative commons (?:zero|cc0|public domain dedication)"),
    ("public-domain", "public domain mark"),
    (
        "public-domain",
        "(?:placed|released|put|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "this (?:work|file|code|image|text|software) is in the public domain",
    ),
    ("public-domain", "work of the (?:united states|u s) (?:federal )?government"),
    ("gpl", f"gnu general public {_LICENSE}"),
    ("gpl-1.0", f"(?:gnu )?general public {_LICENSE} {_VERSION}1"),
    ("gpl-2.0", f"(?:gnu )?general public {_LICENSE} {_VERSION}2"),
    ("gpl-3.0", f"(?:gnu )?general public {_LICENSE} {_VERSION}3"),
    ("gpl-2.0", f"gpl {_VERSION}2"),
    ("gpl-3.0", f"gpl {_VERSION}3"),
    ("gpl-2.0", "gplv2"),
    ("gpl-3.0", "gplv3"),
    ("gpl", "licence publique générale gnu"),
    ("gpl", "licencia pública general (?:de )?gnu"),
    ("lgpl", f"(?:gnu )?(?:lesser|library) general public {_LICENSE}"),
    ("lgpl-2.0", f"(?:gnu )?(?:lesser|library) general public {_LICENSE} {_VERSION}2"),
    ("lgpl-2.1", f"(?:gnu )?lesser general public {_LICENSE} {_VERSION}2 1"),
    ("lgpl-3.0", f"(?:gnu )?lesser general public {_LICENSE} {_VERSION}3"),
    ("lgpl-2.1", f"lgpl {_VERSION}2 1"),
    ("lgpl-3.0", f"lgpl {_VERSION}3"),
    ("lgpl-2.1", "lgplv2 1"),
    ("lgpl-3.0", "lgplv3"),
    ("agpl", f"(?:gnu )?affero general public {_LICENSE}"),
    ("agpl-3.0", f"(?:gnu )?affero general public {_LICENSE} {_VERSION}3"),
    ("agpl-3.0", f"agpl {_VERSION}3"),
    ("agpl-3.0", "agplv3"),
    ("gfdl", f"gnu free documentation {_LICENSE}"),
    ("gfdl", "gnu lizenz für freie dokumentation"),
    ("apache", f"apache (?:software )?{_LICENSE}"),
    ("apache-1.1", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("apache-2.0", f"apache (?:software )?{_LICENSE} {_VERSION}2"),
    ("apache-2.0", f"apache {_VERSION}2 (?:0 )?{_LICENSE}d?"),
    ("apache-2.0", f"{_UNDER}apache {_VERSION}2"),
    ("mit", f"mit (?:x11 )?(?:style )?{_LICENSE}d?"),
    ("mit", f"{_UNDER}mit(?! no attribution)(?: {_LICENSE})?"),
    ("mit", f"expat {_LICENSE}"),
    ("mit-0", "mit no attribution"),
    ("x11", f"x11 {_LICENSE}"),
    ("isc", f"isc {_LICENSE}d?"),
    ("bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("0bsd", f"zero clause bsd(?: {_LICENSE})?"),
    ("bsd-2-clause", f"bsd (?:2|two) clause(?: {_LICENSE})?"),
    ("bsd-2-clause", f"(?:2 clause|two clause|simplified) bsd(?: {_LICENSE})?"),
    ("bsd-2-clause", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", f"bsd (?:3|three) clause(?: {_LICENSE})?"),
    ("bsd-3-clause", f"(?:3 clause|three clause|new|revised|modified) bsd {_LICENSE}"),
    ("bsd-4-clause", f"(?:4 clause|four clause|original) bsd {_LICENSE}"),
    ("mpl", f"mozilla public {_LICENSE}"),
    ("mpl-1.1", f"mozilla public {_LICENSE} {_VERSION}1 1"),
    ("mpl-2.0", f"mozilla public {_LICENSE} {_VERSION}2"),
    ("mpl-2.0", f"mpl {_VERSION}2 0"),
    ("epl", f"eclipse public {_LICENSE}"),
    ("epl-1.0", f"eclipse public {_LICENSE} {_VERSION}1"),
    ("epl-2.0", f"eclipse public {_LICENSE} {_VERSION}2"),
    ("cpl", f"common public {_LICENSE}"),
    ("cddl", f"common development and distribution {_LICENSE}"),
    ("eupl", f"european union public {_LICENSE}"),
    ("eupl", f"eupl {_VERSION}1 [012]"),
    ("cecill", f"cecill (?:[bc] )?(?:free software )?{_LICENSE}"),
    ("cecill", "licence cecill"),
    ("artistic", f"perl artistic {_LICENSE}"),
    ("artistic-2.0", f"artistic {_LICENSE} {_VERSION}2"),
    ("bsl-1.0", f"boost software {_LICENSE}"),
    ("zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("psf", f"python software foundation {_LICENSE}"),
    ("php", f"php {_LICENSE} {_VERSION}3"),
    ("postgresql", f"postgresql {_LICENSE}"),
    ("openssl", f"openssl {_LICENSE}"),
    ("ncsa", f"university of illinois (?:ncsa )?open source {_LICENSE}"),
    ("afl", f"academic free {_LICENSE}"),
    ("osl", f"open software {_LICENSE}"),
    ("ecl", f"educational community {_LICENSE}"),
    ("upl", f"universal permissive {_LICENSE}"),
    ("ms-pl", f"microsoft public {_LICENSE}"),
    ("ms-rl", f"microsoft reciprocal {_LICENSE}"),
    ("lppl", f"latex project public {_LICENSE}"),
    ("zpl", f"zope public {_LICENSE}"),
    ("w3c", f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}"),
    ("mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blue-oak", f"blue oak model {_LICENSE}"),
    ("ofl", f"(?:sil )?open font {_LICENSE}"),
    ("wtfpl", f"wtfpl {_LICENSE}"),
    ("beerware", f"beer ?ware {_LICENSE} revision 42"),
    ("unlicense", "the unlicense"),
    ("odbl", f"open database {_LICENSE}"),
    ("odc-by", f"open data commons attribution {_LICENSE}"),
    ("pddl", f"public domain dedication and {_LICENSE}"),
    ("cdla", f"community data {_LICENSE} agreement"),
    ("ogl", f"open government {_LICENSE}"),
    ("etalab", "licence ouverte (?:etalab|open licence|version 2 0|2 0)"),
    ("dl-de", "datenlizenz deutschland"),
    ("free-art", f"free art {_LICENSE}"),
    ("free-art", "licence art libre"),
    ("gutenberg", f"project gutenberg (?:tm )?{_LICENSE}"),
    ("sspl", f"server side public {_LICENSE}"),
    ("busl", f"business source {_LICENSE}"),
    ("elastic", f"elastic {_LICENSE} {_VERSION}2"),
    ("polyform", "polyform (?:noncommercial|shield|strict|small business)"),
    ("commons-clause", f"commons clause {_LICENSE} condition"),
    ("openrail", "(?:creativeml|bigscience|bigcode) openrail(?: m)?"),
    ("proprietary", f"end user {_LICENSE} agreement"),
    ("proprietary", "proprietary and confidential"),
    ("proprietary", "confidential and proprietary"),
    (
        "noncommercial",
        f"for (?:personal |educational )?(?:and )?{_NONCOMMERCIAL} (?:use|purposes) only",
    ),
    (
        "reserved",
        "may not be (?:copied|reproduced|republished) without"
        " (?:the )?(?:prior |express )?(?:written )?permission",
    ),
    ("reserved", "alle rechte vorbehalten"),
    ("reserved", "tous droits réservés"),
    ("reserved", "todos los derechos reservados"),
    ("reserved", "todos os direitos reservados"),
    ("reserved", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "alle rechten voorbehouden"),
    ("reserved", "wszelkie prawa zastrzeżone"),
    ("reserved", "все права защищены"),
    (
        "no-ai-training",
        "(?:may|must|shall) not be used (?:to train|for training)"
        " (?:any )?(?:ai|artificial intelligence|machine learning)",
    ),
    (
        "no-ai-training",
        "rights (?:are )?reserved including those for text and data mining",
    ),
)

# Generic mentions, which count only when no more specific match overlaps them.
_MENTIONS = (
    ("cc", "creative commons"),
    ("cc", "some rights reserved"),
    ("cc0", "cc0"),
    ("gpl", "gnu gpl"),
    ("lgpl", "lgpl"),
    ("agpl", "agpl"),
    ("gfdl", "gfdl"),
    ("odbl", "odbl"),
    ("cddl", "cddl"),
    ("public-domain", "public domain"),
    ("public-domain", "gemeinfrei"),
    ("public-domain", "domaine public"),
    ("public-domain", "dominio público"),
    ("copyright", r"copyright (?:c |© ?)?(?:19|20)\d\d"),
    ("copyright", r"© (?:19|20)\d\d"),
    ("copyright", "urheberrechtlich geschützt"),
)

# Three literal phrases that reports count wherever they occur. They come first in `RULES`.
BASE_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

_STRICT_RULES = tuple(
    Rule(label, phrase, 1, 0.6, strict=True) for label, phrase in BASE_PHRASES
)

RULES = _STRICT_RULES + tuple(
    Rule(label, pattern, priority, confidence)
    for signatures, priority, confidence in (
        (BASE_PHRASES, 1, 0.6),
        (_DISCLAIMERS, 4, 0.0),
        (_NOTICES, 3, 1.0),
        (_LICENSE_URLS, 3, 0.9),
        (_NAMES, 2, 0.8),
        (_MENTIONS, 1, 0.4),
    )
    for label, pattern in signatures
)
