"""The signatures that the license scan looks for, as tables of expressions.

Expressions are matched against a text's words in lower case with one space
between them, so ``Version 2.0`` reads ``version 2 0``. ``<2 0>`` stands for that
version number with or without the word before it and a final zero. Every
expression is tried only on texts that hold its keyword.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: Beginnings of words; a text without any of them has no license statement.
CUES = ("licen", "lizenz", "spdx", " cc", "commons", "gpl", "copy", "domain", "reserved", "wtfpl", "warrant", "redistribut", "permi", " bsd")

#: SPDX id; keyword; how the license is named.
NAMES = """
0BSD; bsd; (?:zero clause|0 clause) bsd(?: license)?|bsd zero clause license
AFL-3.0; academic; academic free license(?: <3 0>)?
AGPL-3.0; affero; (?:gnu )?affero general public license(?: <3 0>)?
AGPL-1.0; affero; affero general public license <1 0>
Apache-1.1; apache; apache (?:software )?license <1 1>
Apache-2.0; apache; (?:apache (?:software )?license|apache licensed?)(?: <2 0>)?
APSL-2.0; apple; apple public source license(?: <2 0>)?
Artistic-1.0; artistic; artistic license <1 0>
Artistic-2.0; artistic; artistic license(?: <2 0>)?
Beerware; beer; beer ?ware license
BSD-1-Clause; bsd; bsd (?:1|one) clause(?: license)?
BSD-2-Clause; bsd; (?:bsd (?:2|two) clause|(?:simplified|freebsd|2 clause|two clause) bsd)(?: license)?
BSD-3-Clause; bsd; (?:bsd (?:3|three) clause|(?:new|revised|modified|3 clause|three clause) bsd)(?: license)?
BSD-4-Clause; bsd; (?:bsd (?:4|four) clause|(?:original|4 clause|four clause) bsd)(?: license)?
BSD; bsd; bsd(?: style)? license
BSL-1.0; boost; boost software license(?: <1 0>)?
BUSL-1.1; business; business source license(?: <1 1>)?
CAL-1.0; cryptographic; cryptographic autonomy license(?: <1 0>)?
CC0-1.0; cc0; cc0(?: <1 0>)?(?: universal)?
CC0-1.0; zero; creative commons zero(?: <1 0>)?(?: universal)?
CC-BY; attribution; creative commons attribution(?: license)?
CC-BY-2.0; cc; cc by <2 0>
CC-BY-2.5; cc; cc by <2 5>
CC-BY-3.0; cc; cc by <3 0>
CC-BY-3.0; attribution; creative commons attribution <3 0>
CC-BY-4.0; cc; cc by <4 0>
CC-BY-4.0; attribution; creative commons attribution <4 0>
CC-BY-NC; noncommercial; creative commons attribution noncommercial(?: license)?
CC-BY-NC-2.0; cc; cc by nc <2 0>
CC-BY-NC-3.0; cc; cc by nc <3 0>
CC-BY-NC-4.0; cc; cc by nc <4 0>
CC-BY-NC-4.0; attribution; creative commons attribution non ?commercial <4 0>
CC-BY-NC-ND-3.0; cc; cc by nc nd <3 0>
CC-BY-NC-ND-4.0; cc; cc by nc nd <4 0>
CC-BY-NC-ND-4.0; attribution; creative commons attribution non ?commercial no ?deriv(?:ative)?s <4 0>
CC-BY-NC-SA-3.0; cc; cc by nc sa <3 0>
CC-BY-NC-SA-4.0; cc; cc by nc sa <4 0>
CC-BY-NC-SA-4.0; attribution; creative commons attribution non ?commercial share ?alike <4 0>
CC-BY-ND-3.0; cc; cc by nd <3 0>
CC-BY-ND-4.0; cc; cc by nd <4 0>
CC-BY-ND-4.0; attribution; creative commons attribution no ?deriv(?:ative)?s <4 0>
CC-BY-SA-3.0; cc; cc by sa <3 0>
CC-BY-SA-3.0; attribution; creative commons attribution share ?alike <3 0>
CC-BY-SA-4.0; cc; cc by sa <4 0>
CC-BY-SA-4.0; attribution; creative commons attribution share ?alike <4 0>
CDDL-1.0; distribution; common development and distribution license(?: <1 0>)?
CDDL-1.1; distribution; common development and distribution license <1 1>
CDLA-Permissive-2.0; data; community data license agreement permissive(?: <2 0>)?
CDLA-Sharing-1.0; data; community data license agreement sharing(?: <1 0>)?
CECILL-2.1; cecill; (?:cecill(?: free software)? licen[cs]e(?: agreement)?|licence cecill)(?: <2 1>)?
CECILL-B; cecill; cecill b(?: licen[cs]e)?
CECILL-C; cecill; cecill c(?: licen[cs]e)?
CERN-OHL-P-2.0; cern; cern open hardware licen[cs]e <2 0> permissive
CERN-OHL-S-2.0; cern; cern open hardware licen[cs]e(?: <2 0>)?(?: strongly reciprocal)?
ClArtistic; clarified; clarified artistic license
CPAL-1.0; attribution; common public attribution license(?: <1 0>)?
CPL-1.0; common; common public license(?: <1 0>)?
ECL-2.0; educational; educational community license(?: <2 0>)?
EFL-2.0; eiffel; eiffel forum license(?: <2 0>)?
Elastic-2.0; elastic; elastic license(?: <2 0>)?
EPL-1.0; eclipse; eclipse public license <1 0>
EPL-2.0; eclipse; eclipse public license(?: <2 0>)?
EUPL-1.1; european; european union public licen[cs]e <1 1>
EUPL-1.2; european; european union public licen[cs]e(?: <1 2>)?
FSFAP; preserved; copying and distribution of this file with or without modification are permitted
FTL; freetype; freetype (?:project )?license
GFDL-1.2; documentation; (?:gnu )?free documentation license <1 2>
GFDL-1.3; documentation; (?:gnu )?free documentation license(?: <1 3>)?
GPL-1.0; general; (?:gnu )?general public license <1 0>
GPL-2.0; general; (?:gnu )?general public license <2 0>
GPL-2.0; gplv2; gplv2
GPL-2.0; gpl; (?:gnu )?gpl <2 0>
GPL-3.0; general; (?:gnu )?general public license <3 0>
GPL-3.0; gplv3; gplv3
GPL-3.0; gpl; (?:gnu )?gpl <3 0>
HPND; historical; historical permission notice and disclaimer
ICU; icu; icu license
IJG; jpeg; independent jpeg group license
ImageMagick; imagemagick; imagemagick license
IPL-1.0; ibm; ibm public license(?: <1 0>)?
ISC; isc; isc license
JSON; json; json license
LGPL-2.0; library; (?:gnu )?library general public license(?: <2 0>)?
LGPL-2.1; lesser; (?:gnu )?lesser general public license <2 1>
LGPL-2.1; lgpl; (?:gnu )?lgpl <2 1>
LGPL-3.0; lesser; (?:gnu )?lesser general public license(?: <3 0>)?
LGPL-3.0; lgpl; (?:gnu )?lgpl <3 0>
Libpng; libpng; libpng license
LPL-1.02; lucent; lucent public license(?: <1 02>)?
LPPL-1.3c; latex; latex project public license(?: <1 3c>)?
MirOS; miros; miros licen[cs]e
MIT; mit; (?:mit licensed?|(?:the )?expat license|mit x11 license)
MIT-0; mit; mit no attribution(?: license)?
MPL-1.1; mozilla; mozilla public license <1 1>
MPL-2.0; mozilla; mozilla public license(?: <2 0>)?
MPL-2.0; mpl; mpl <2 0>
MS-PL; microsoft; microsoft public license
MS-RL; microsoft; microsoft reciprocal license
MulanPSL-2.0; mulan; mulan (?:permissive software license|psl)(?: <2 0>)?
NASA-1.3; nasa; nasa open source agreement(?: <1 3>)?
NCSA; ncsa; (?:university of illinois )?ncsa(?: open source)? license
NPL-1.1; netscape; netscape public license(?: <1 1>)?
ODbL-1.0; database; open (?:data commons open )?database license(?: <1 0>)?
ODC-By-1.0; data; open data commons attribution license(?: <1 0>)?
OFL-1.1; font; (?:sil )?open font license(?: <1 1>)?
OGL-UK-3.0; government; open government licen[cs]e(?: <3 0>)?
OpenSSL; openssl; openssl license
OSL-3.0; open; open software license(?: <3 0>)?
PDDL-1.0; dedication; (?:open data commons )?public domain dedication and license(?: <1 0>)?
PHP-3.01; php; php license(?: <3 01>)?
PolyForm-Noncommercial-1.0.0; polyform; polyform noncommercial license(?: 1 0 0)?
PostgreSQL; postgresql; postgresql licen[cs]e
PSF-2.0; python; python software foundation license(?: <2 0>)?
QPL-1.0; q; q public license(?: <1 0>)?
Ruby; ruby; ruby license
Sleepycat; sleepycat; sleepycat license
SPL-1.0; sun; sun public license(?: <1 0>)?
SSPL-1.0; server; server side public license(?: <1 0>)?
Unicode-3.0; unicode; unicode license(?: <3 0>)?
Unlicense; unlicense; unlicense
UPL-1.0; universal; universal permissive license(?: <1 0>)?
Vim; vim; vim license
W3C; w3c; w3c software(?: notice and)? license
WTFPL; wtfpl; wtfpl
WTFPL; want; do what the fuck you want to public license
X11; x11; x11 license
Zend-2.0; zend; zend license(?: <2 0>)?
Zlib; zlib; zlib(?: libpng)? license
ZPL-2.1; zope; zope public license(?: <2 1>)?
"""

#: SPDX id; keyword; words that stand only in the license's own text.
TEXTS = """
Apache-2.0; apache; licensed under the apache license version 2 0 the license you may not use this file except in compliance
BSD-2-Clause; redistributions; redistributions in binary form must reproduce the above copyright notice this list of conditions
BSD-3-Clause; endorse; may be used to endorse or promote products derived from this software without specific prior written permission
BSD-4-Clause; advertising; all advertising materials mentioning features or use of this software must display the following acknowledge?ment
BSL-1.0; organization; permission is hereby granted free of charge to any person or organization obtaining a copy of the software
CC0-1.0; waived; the person who associated a work with this deed has dedicated the work to the public domain by waiving
GPL-2.0; later; either version 2 of the license or at your option any later version
GPL-3.0; later; either version 3 of the license or at your option any later version
ISC; fee; permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
MIT; person; permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
MPL-2.0; mozilla; this source code form is subject to the terms of the mozilla public license v 2 0
OFL-1.1; font; permission is hereby granted free of charge to any person obtaining a copy of the font software
Unlicense; unencumbered; this is free and unencumbered software released into the public domain
Zlib; implied; this software is provided as is without any express or implied warranty
"""

#: Label; keyword; statements about rights that name no license.
NOTICES = """
public-domain; domain; (?:in|into|to|within) the public domain|public domain work
copyleft; copyleft; copyleft
copyright; copyright; copyright (?:c )?(?:19|20)[0-9][0-9]|copyrighted material|under copyright
no-license; permission; (?:without|prior) (?:the )?(?:prior |express )?written permission
proprietary; proprietary; proprietary and confidential|proprietary licen[cs]e
rights-some; reserved; some rights reserved
license-unclear; license; (?:licensed|released|distributed) under (?:the|a) [^ ]+ (?:[^ ]+ )?license
"""

#: Phrases counted in every text; these labels are never suppressed.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


@dataclass(frozen=True)
class Rule:
    """One signature. Of overlapping finds the one with the higher ``priority`` is kept."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


def _entries(table: str) -> list[list[str]]:
    return [line.split("; ", 2) for line in table.strip().splitlines()]


def _versions(pattern: str) -> str:
    """``<2 0>`` as an expression for 2.0, 2 (for a final zero), v2.0 and version 2.0."""
    def number(found: re.Match) -> str:
        major, minor = found.group(1).split()
        return rf"(?:version |ver |v )?v?{major}" + ("(?: 0)?" if minor == "0" else f" {minor}")

    return re.sub(r"<([^>]+)>", number, pattern)


def id_words(license_id: str) -> str:
    """An SPDX id as it reads among a text's words."""
    return " ".join(re.findall(r"[0-9a-z]+", license_id.lower()))


def license_rules() -> list[Rule]:
    """Every signature: license texts, tags, addresses, names and notices, in this order of trust."""
    ids = sorted({entry[0] for entry in _entries(NAMES)})
    rules = [Rule(i, k, p, 4, 1.0) for i, k, p in _entries(TEXTS)]
    rules += [Rule(i, "spdx", f"spdx license identifier {id_words(i)}", 3, 1.0) for i in ids]
    rules += [Rule(i, "org", f"(?:opensource|spdx) org licenses? {id_words(i)}", 3, 0.9) for i in ids]
    rules += [Rule(i, k, p, 2, 0.8) for i, k, p in _entries(NAMES)]
    rules += [Rule(i, k, p, 1, 0.4) for i, k, p in _entries(NOTICES)]
    return [Rule(r.label.lower(), r.keyword, _versions(r.pattern), r.priority, r.confidence) for r in rules]
