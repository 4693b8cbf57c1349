"""Signature rules for software and content licences.

Patterns are matched against a text's lower-case words joined by single blanks, so ``"Apache-2.0"`` is
``apache 2 0``. Every rule has keywords, separated by blanks. A word of the text must
begin with one of them before the pattern is tried, so each form of the pattern needs such a word.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    priority: int  # 3: licence tag, 2: grant or licence text, 1: mention of a name
    keyword: str
    pattern: str


# identifier | pattern of the licence's name | keywords with which a word of the name begins
LICENSES = """
Apache-2.0 | apache (software )?licen[cs]e,? (version |v)?2( 0)? | apache
Apache-1.1 | apache (software )?licen[cs]e (version |v)?1 1 | apache
MIT | mit licen[cs]e | mit
MIT-0 | mit no attribution( licen[cs]e)? | attribution
BSD-2-Clause | (bsd 2 clause|2 clause bsd|simplified bsd|freebsd)( licen[cs]e)? | bsd freebsd
BSD-3-Clause | (bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)( licen[cs]e)? | bsd
BSD-4-Clause | (bsd 4 clause|4 clause bsd|original bsd)( licen[cs]e)? | bsd
0BSD | (zero clause bsd|bsd zero clause|0bsd)( licen[cs]e)? | bsd 0bsd
ISC | isc licen[cs]e | isc
GPL-1.0 | (gnu )?(gpl|general public licen[cs]e) (version |v)?1( 0)? | g
GPL-2.0 | (gnu )?(gpl|general public licen[cs]e) (version |v)?2( 0)? | g
GPL-3.0 | (gnu )?(gpl|general public licen[cs]e) (version |v)?3( 0)? | g
LGPL-2.0 | (gnu )?(lgpl|library general public licen[cs]e) (version |v)?2( 0)? | l
LGPL-2.1 | (gnu )?(lgpl|lesser general public licen[cs]e) (version |v)?2 1 | l
LGPL-3.0 | (gnu )?(lgpl|lesser general public licen[cs]e) (version |v)?3( 0)? | l
AGPL-3.0 | (gnu )?(agpl|affero general public licen[cs]e) (version |v)?3( 0)? | a
GFDL-1.3 | (gnu )?free documentation licen[cs]e( (version |v)?1 [1-3])? | documentation
MPL-1.1 | mozilla public licen[cs]e (version |v)?1 1 | mozilla
MPL-2.0 | mozilla public licen[cs]e (version |v)?2( 0)? | mozilla
EPL-1.0 | eclipse public licen[cs]e (version |v)?1( 0)? | eclipse
EPL-2.0 | eclipse public licen[cs]e (version |v)?2( 0)? | eclipse
CDDL-1.0 | common development and distribution licen[cs]e | distribution
CPL-1.0 | common public licen[cs]e | common
EUPL-1.2 | european union public licen[cs]e | european
CECILL-2.1 | cecill( free software)? licen[cs]e | cecill
Artistic-1.0 | artistic licen[cs]e 1( 0)? | artistic
Artistic-2.0 | artistic licen[cs]e 2( 0)? | artistic
BSL-1.0 | boost software licen[cs]e | boost
BUSL-1.1 | business source licen[cs]e | business
Zlib | zlib (libpng )?licen[cs]e | zlib
Libpng | libpng licen[cs]e | libpng
Unlicense | the unlicense | unlicense
WTFPL | (wtfpl|do what the fuck you want to public licen[cs]e) | w
CC0-1.0 | (cc0|creative commons zero)( 1 0)?( universal)? | c
CC-BY-4.0 | (cc by|creative commons attribution) 4 0( international)? | c
CC-BY-3.0 | (cc by|creative commons attribution) 3 0( unported)? | c
CC-BY-2.0 | (cc by|creative commons attribution) 2 [05]( generic)? | c
CC-BY-SA-4.0 | (cc by sa|creative commons attribution share ?alike) 4 0( international)? | c
CC-BY-SA-3.0 | (cc by sa|creative commons attribution share ?alike) 3 0( unported)? | c
CC-BY-NC-4.0 | (cc by nc|creative commons attribution non ?commercial) 4 0( international)? | c
CC-BY-ND-4.0 | (cc by nd|creative commons attribution no ?deriv(ative)?s) 4 0( international)? | c
CC-BY-NC-SA-4.0 | (cc by nc sa|creative commons attribution non ?commercial share ?alike) 4 0( international)? | c
CC-BY-NC-ND-4.0 | (cc by nc nd|creative commons attribution non ?commercial no ?deriv(ative)?s) 4 0( international)? | c
ODbL-1.0 | open (data commons open )?database licen[cs]e | database
ODC-By-1.0 | open data commons attribution licen[cs]e | commons
PDDL-1.0 | public domain dedication and licen[cs]e | dedication
OGL-UK-3.0 | open government licen[cs]e | government
OFL-1.1 | (sil )?open font licen[cs]e | font
PSF-2.0 | python software foundation licen[cs]e | python
PHP-3.01 | php licen[cs]e | php
Ruby | ruby licen[cs]e | ruby
OpenSSL | openssl licen[cs]e | openssl
PostgreSQL | postgresql licen[cs]e | postgresql
NCSA | (university of illinois )?ncsa open source licen[cs]e | ncsa
MS-PL | microsoft public licen[cs]e | microsoft
MS-RL | microsoft reciprocal licen[cs]e | microsoft
OSL-3.0 | open software licen[cs]e | open
AFL-3.0 | academic free licen[cs]e | academic
ECL-2.0 | educational community licen[cs]e | educational
UPL-1.0 | universal permissive licen[cs]e | universal
SSPL-1.0 | server side public licen[cs]e | server
Elastic-2.0 | elastic licen[cs]e | elastic
MulanPSL-2.0 | mulan (psl|permissive software licen[cs]e) | mulan
BlueOak-1.0.0 | blue oak model licen[cs]e | oak
Vim | vim licen[cs]e | vim
X11 | x11 licen[cs]e | x11
W3C | w3c (software|document) (notice and )?licen[cs]e | w3c
IPL-1.0 | ibm public licen[cs]e | ibm
NPL-1.1 | netscape public licen[cs]e | netscape
QPL-1.0 | q public licen[cs]e | q
SPL-1.0 | sun public licen[cs]e | sun
LPPL-1.3c | latex project public licen[cs]e | latex
RPL-1.5 | reciprocal public licen[cs]e | reciprocal
CAL-1.0 | cryptographic autonomy licen[cs]e | cryptographic
CPAL-1.0 | common public attribution licen[cs]e | attribution
HPND | historical permission notice and disclaimer | historical
BitTorrent-1.1 | bittorrent open source licen[cs]e | bittorrent
OpenRAIL-M | (bigscience )?(creativeml )?open ?rail( m)?( licen[cs]e)? | open
Llama-2 | llama 2 community licen[cs]e | llama
"""

# label | keyword | pattern: sentences that stand in the licences themselves or in their usual notices
NOTICES = """
Apache-2.0 | apache | licensed under the apache licen[cs]e
Apache-2.0 | compliance | you may not use this file except in compliance with the licen[cs]e
Apache-2.0 | warranties | distributed on an as is basis without warranties or conditions of any kind
MIT | hereby | permission is hereby granted free of charge to any person obtaining a copy
MIT | substantial | shall be included in all copies or substantial portions of the software
BSD | redistribution | redistribution and use in source and binary forms with or without modification are permitted
BSD | redistributions | redistributions of source code must retain the above copyright notice
BSD-3-Clause | endorse | neither the name of .{1,80}? may be used to endorse or promote products
BSD-4-Clause | advertising | all advertising materials mentioning features or use of this software
ISC | purpose | permission to use copy modify and or distribute this software for any purpose
GPL | redistribute | you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e
LGPL | redistribute | you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public licen[cs]e
AGPL | redistribute | you can redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e
GPL-2.0-or-later | option | either version 2 of the licen[cs]e or at your option any later version
GPL-3.0-or-later | option | either version 3 of the licen[cs]e or at your option any later version
GPL | gnu | received a copy of the gnu general public licen[cs]e
MPL-2.0 | mozilla | subject to the terms of the mozilla public licen[cs]e
Unlicense | unencumbered | free and unencumbered software released into the public domain
Public-Domain | domain | (released|dedicated|placed) (in|in ?to|to) the public domain
Public-Domain | domain | this (work|text|file|software) is in the public domain
Zlib | express | this software is provided as is without any express or implied warranty
BSL-1.0 | boost | distributed under the boost software licen[cs]e
CC | commons | licensed under (a|the) creative commons
CC-BY | commons | creative commons attribution
CC-BY | by | cc by
CC-BY-SA | by | cc by sa
CC-BY-NC | by | cc by nc
CC-BY-ND | by | cc by nd
CC-BY-NC-SA | by | cc by nc sa
CC-BY-NC-ND | by | cc by nc nd
GPL | gpl | (gnu )?gpl
LGPL | lgpl | (gnu )?lgpl
AGPL | agpl | (gnu )?agpl
GPL | public | gnu general public licen[cs]e
OFL-1.1 | font | this font software is licensed under the sil open font licen[cs]e
Proprietary | proprietary | (confidential and proprietary|proprietary and confidential)
Proprietary | permission | (may not|must not|cannot) be (reproduced|copied|republished|redistributed) without (prior |express |the )*(written )?permission
Proprietary | prohibited | unauthori[sz]ed (copying|reproduction|distribution|use) .{0,60}?(is|are) (strictly )?prohibited
Copyright | copyright | copyright (c )?(19|20)[0-9][0-9]
Copyright | reserved | (all|some) rights reserved
Commercial | commercial noncommercial | licen[cs]ed for non ?commercial use only
Commercial | end | end user licen[cs]e agreement
"""


def _rows(table: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(" | ")] for line in table.strip().splitlines()]


def license_rules() -> list[Rule]:
    """All rules in order: tags, grants and notices, names. Earlier rules win ties."""
    tags, grants, names = [], [], []
    for label, name, keyword in _rows(LICENSES):
        ident = label.lower().replace("-", " ").replace(".", " ")
        tags.append(Rule(label, 3, "identifier", f"spdx licen[cs]e identifier {ident}( only| or later)?"))
        grants.append(
            Rule(label, 2, keyword, f"(licen[cs]ed|released|distributed|published|available|provided) under (the |a |an )?(terms of the )?({name})")
        )
        names.append(Rule(label, 1, keyword, name))
    notices = [Rule(label, 2 if " " in pattern and len(pattern) > 28 else 1, keyword, pattern) for label, keyword, pattern in _rows(NOTICES)]
    return [*tags, *grants, *notices, *names]
