"""Signature rules for licence texts, notices and names.

One rule per line: ``label | keyword | pattern``.  A pattern is a regular
expression over lower-cased words with single spaces between them; ``<n>``
stands for up to n words of any kind.  The keyword is a word that every match
holds, so texts without it are never searched.  Sections run from the most to
the least telling rules.
"""

from __future__ import annotations

# Phrases that are counted on their own and never give way to other findings.
BASE_RULES = """
cc-by | cc | cc by
gpl | general | general public license
reserved | reserved | all rights reserved
"""

# Sentences of the licence texts themselves.
TEXT_RULES = """
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy <40> without restriction
mit-0 | furnished | deal in the software without restriction <30> permit persons to whom the software is furnished to do so the software is provided
mit | substantial | copyright notice and this permission notice shall be included in all copies or substantial portions
x11 | advertising | name of the x consortium shall not be used in advertising
isc | purpose | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided
0bsd | purpose | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted the software
bsd | redistributions | redistributions of source code must retain the above copyright notice
bsd | redistributions | redistributions in binary form must reproduce the above copyright notice
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse | neither the name of <20> may be used to endorse or promote products
bsd-3-clause | contributors | nor the names of its contributors may be used
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
bsd-patent | patent | subject to the terms and conditions of this license each copyright holder and contributor hereby grants <20> patent license
apache-2.0 | perpetual | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-2.0 | perpetual | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable <9> patent license
apache-1.1 | apache | this product includes software developed by the apache software foundation
gpl-2.0 | freedom | the licenses for most software are designed to take away your freedom to share and change it
gpl-2.0 | verbatim | you may copy and distribute verbatim copies of the program s source code as you receive it
gpl-3.0 | copyleft | the gnu general public license is a free copyleft license for software and other kinds of works
gpl-3.0 | propagate | to propagate a work means to do anything with it
agpl-3.0 | remotely | users interacting with it remotely through a computer network
lgpl-2.1 | linking | linking a program with a library <25> combined work
lgpl-2.1 | lesser | this license the lesser general public license applies to some specially designated software
lgpl-3.0 | combined | a combined work is a work produced by combining or linking an application with the library
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 | secondary | incompatible with secondary licenses means
mpl-1.1 | initial | the initial developer hereby grants you a world wide royalty free non exclusive license
epl-2.0 | eclipse | the accompanying program is provided under the terms of this eclipse public license
epl-1.0 | agreement | any use reproduction or distribution of the program constitutes recipient s acceptance of this agreement
cddl-1.0 | covered | covered software means a the original software or b modifications
ms-pl | contributor | each contributor grants you a non exclusive worldwide royalty free copyright license to reproduce its contribution
artistic-2.0 | package | this license establishes the terms under which a given free software package may be copied
artistic-1.0 | package | state the conditions under which a package may be copied
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | fuck | do what the fuck you want to
zlib | misrepresented | the origin of this software must not be misrepresented
zlib | plainly | altered source versions must be plainly marked as such
bsl-1.0 | organization | permission is hereby granted free of charge to any person or organization obtaining a copy
cc0-1.0 | waives | affirmer hereby overtly fully permanently irrevocably and unconditionally waives
cc0-1.0 | dedicated | dedicated <6> work to the public domain by waiving
cc-by-4.0 | licensor | licensor hereby grants you a worldwide royalty free non sublicensable non exclusive irrevocable license
cc-by-nc-4.0 | noncommercial | noncommercial means not primarily intended for or directed towards commercial advantage
cc-by-sa-4.0 | adapter | the adapter s license you apply must be a creative commons license with the same license elements
cc-by-nd-4.0 | adapted | produce and reproduce but not share adapted material
ofl-1.1 | fonts | the fonts including any derivative works can be bundled embedded redistributed
ofl-1.1 | reserved | reserved font name refers to any names specified as such
odbl-1.0 | database | the licensor grants to you a worldwide royalty free non exclusive <9> license to use the database
gfdl-1.3 | invariant | with no invariant sections no front cover texts and no back cover texts
psf-2.0 | psf | psf hereby grants licensee a nonexclusive royalty free world wide license
openssl | openssl | this product includes software developed by the openssl project
ncsa | documentation | redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimers <60> documentation
postgresql | documentation | permission to use copy modify and distribute this software and its documentation for any purpose without fee
hpnd | documentation | permission to use copy modify and distribute this software and its documentation for any purpose and without fee
eupl-1.2 | licence | the licensor grants you a worldwide royalty free non exclusive sublicensable licence
busl-1.1 | production | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use
sspl-1.0 | service | make the functionality of the program or a modified version available to third parties as a service
elastic-2.0 | managed | you may not provide the software to third parties as a hosted or managed service
commons-clause | sell | the license does not grant to you the right to sell the software
polyform-nc | noncommercial | any noncommercial purpose is a permitted purpose
json | evil | the software shall be used for good not evil
beerware | beer | you can buy me a beer in return
no-warranty | warranty | the software is provided as is without warranty of any kind
no-warranty | disclaimed | implied warranties of merchantability and fitness for a particular purpose are disclaimed
"""

# Sentences that put a work under a licence.
NOTICE_RULES = """
apache-2.0 | apache | licensed under the apache license <1> version 2 0
apache-2.0 | apache | you may not use this file except in compliance with the license <20> www apache org licenses license 2 0
apache-2.0 | apache | spdx license identifier apache 2 0
apache | apache | (released|distributed|licensed|available) under <4> apache <1> license
mit | mit | spdx license identifier mit
mit | mit | (released|distributed|licensed|available|published) under <4> mit licen[sc]e
mit-0 | mit | spdx license identifier mit 0
bsd-2-clause | bsd | spdx license identifier bsd 2 clause
bsd-3-clause | bsd | spdx license identifier bsd 3 clause
bsd | bsd | (released|distributed|licensed|available|published) under <6> bsd <3> licen[sc]e
isc | isc | spdx license identifier isc
isc | isc | (released|distributed|licensed|available) under <4> isc licen[sc]e
zlib | zlib | (released|distributed|licensed|available) under <4> zlib <2> licen[sc]e
bsl-1.0 | boost | distributed under the boost software license version 1 0
bsl-1.0 | bsl | spdx license identifier bsl 1 0
gpl-2.0 | general | gnu general public license <12> version 2( 0)? of the license
gpl-3.0 | general | gnu general public license <12> version 3( 0)? of the license
gpl-2.0 | gpl | spdx license identifier gpl 2 0( only| or later)?
gpl-3.0 | gpl | spdx license identifier gpl 3 0( only| or later)?
gpl | redistribute | this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl | general | (released|distributed|licensed|available|published) under <8> general public licen[sc]e
agpl-3.0 | agpl | spdx license identifier agpl 3 0( only| or later)?
agpl-3.0 | affero | under the terms of the gnu affero general public license
lgpl-2.1 | lgpl | spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0 | lgpl | spdx license identifier lgpl 3 0( only| or later)?
lgpl | lesser | under the terms of the gnu lesser general public license
lgpl-2.0 | library | under the terms of the gnu library general public license
mpl-2.0 | mpl | spdx license identifier mpl 2 0
mpl-2.0 | mozilla | subject to the terms of the mozilla public license <2> 2 0
mpl-1.1 | mozilla | subject to the mozilla public license version 1 1
epl-2.0 | epl | spdx license identifier epl 2 0
epl | eclipse | (released|distributed|licensed|available|provided) under <8> eclipse public license
cddl-1.0 | cddl | (released|distributed|licensed|available) under <8> cddl
artistic-2.0 | artistic | (released|distributed|licensed|available|redistribute) <12> under <6> artistic license
perl | perl | under the same terms as perl( 5)? itself
ruby | ruby | under the same terms as ruby
psf-2.0 | python | (released|distributed|licensed|available) under <4> python software foundation license
unlicense | unlicense | spdx license identifier unlicense
unlicense | unlicense | (released|distributed|licensed|available) under <3> unlicense
cc0-1.0 | cc0 | (released|distributed|licensed|available|published|dedicated) <4> under <4> cc0
cc0-1.0 | cc0 | spdx license identifier cc0 1 0
cc-by-4.0 | attribution | licensed under a creative commons attribution 4 0 international license
cc-by-3.0 | attribution | licensed under a creative commons attribution 3 0 <2> license
cc-by-sa-4.0 | sharealike | licensed under a creative commons attribution sharealike 4 0 international license
cc-by-sa-3.0 | attribution | available under the creative commons attribution share( )?alike license
cc-by-sa | sharealike | (released|distributed|licensed|available|published) under <5> attribution sharealike
cc-by-nc | noncommercial | (released|distributed|licensed|available|published) under <5> attribution noncommercial
cc-by-nd | noderivatives | (released|distributed|licensed|available|published) under <5> attribution noderivatives
cc-by-nc-sa | sharealike | (released|distributed|licensed|available|published) under <5> attribution noncommercial sharealike
cc-by-nc-nd | noderivatives | (released|distributed|licensed|available|published) under <5> attribution noncommercial noderivatives
cc | commons | (released|distributed|licensed|available|published) under <4> creative commons <4> licen[sc]e
ofl-1.1 | font | licensed under the sil open font license
gfdl | documentation | under the terms of the gnu free documentation license
odbl-1.0 | database | (made|released|licensed) <4> under the open database license
ogl-3.0 | government | licensed under the open government licen[sc]e v3 0
ogl | government | contains public sector information licensed under the open government licen[sc]e
eupl | eupl | licensed under the eupl
ms-pl | microsoft | (released|distributed|licensed|available) under <4> microsoft public license
busl-1.1 | business | (released|licensed|available) under <4> business source license
sspl-1.0 | server | (released|licensed|available) under <4> server side public license
elastic-2.0 | elastic | (released|licensed|available) under <4> elastic license
public-domain | domain | (released|dedicated|placed|put) <5> (in|to|into) the public domain
public-domain | domain | this (work|file|text|book|document) is in the public domain
proprietary | confidential | (proprietary and confidential|confidential and proprietary)
proprietary | unauthorized | unauthorized (copying|use|reproduction|distribution) <12> is (strictly )?prohibited
proprietary | reproduced | no part of this (publication|book|work|document) may be reproduced
proprietary | permission | may not be (reproduced|copied|published|redistributed) <12> without <6> permission
proprietary | permission | without the (prior |express )+written permission of the (publisher|author|copyright)
personal-use | personal | for personal( and)? non( )?commercial use only
personal-use | educational | for educational purposes only
press | broadcast | this material may not be published broadcast rewritten or redistributed
reserved | reserved | (some|certain) rights reserved
reserved | rechte | alle rechte vorbehalten
reserved | droits | tous droits réservés
reserved | derechos | todos los derechos reservados
reserved | diritti | tutti i diritti riservati
reserved | direitos | todos os direitos reservados
"""

# Names of licences.
NAME_RULES = """
apache-2.0 | apache | apache <1> 2( 0)?
apache | apache | apache (public |software )?licen[sc]e
mit | mit | mit licen[sc]e
mit | expat | expat licen[sc]e
x11 | x11 | x11 licen[sc]e
bsd-2-clause | bsd | bsd (2|two) clause
bsd-2-clause | bsd | (simplified|freebsd|2 clause|two clause) bsd
bsd-3-clause | bsd | bsd (3|three) clause
bsd-3-clause | bsd | (new|modified|revised|3 clause|three clause) bsd
bsd-4-clause | bsd | (original|4 clause|four clause) bsd
bsd | bsd | bsd (style )?licen[sc]e
0bsd | 0bsd | 0bsd
isc | isc | isc licen[sc]e
zlib | zlib | zlib( libpng)? licen[sc]e
bsl-1.0 | boost | boost software licen[sc]e
gpl-1.0 | gpl | gpl v?1( 0)?
gpl-2.0 | gpl | gpl v?2( 0)?
gpl-2.0 | gplv2 | gplv2
gpl-3.0 | gpl | gpl v?3( 0)?
gpl-3.0 | gplv3 | gplv3
gpl | gpl | gnu gpl
lgpl-2.0 | lgpl | lgpl v?2( 0)?
lgpl-2.1 | lgpl | lgpl v?2 1
lgpl-2.1 | lgplv2 | lgplv2( 1)?
lgpl-3.0 | lgpl | lgpl v?3( 0)?
lgpl-3.0 | lgplv3 | lgplv3
lgpl | lesser | (gnu )?lesser general public licen[sc]e
lgpl-2.0 | library | gnu library general public licen[sc]e
agpl-3.0 | agpl | agpl v?3( 0)?
agpl-3.0 | agplv3 | agplv3
agpl | affero | (gnu )?affero general public licen[sc]e
gfdl | documentation | (gnu )?free documentation licen[sc]e
gfdl | gfdl | gfdl
mpl-1.1 | mpl | mpl 1 1
mpl-2.0 | mpl | mpl 2 0
mpl | mozilla | mozilla public licen[sc]e
epl-1.0 | epl | epl v?1 0
epl-2.0 | epl | epl v?2 0
epl | eclipse | eclipse public licen[sc]e
edl-1.0 | eclipse | eclipse distribution licen[sc]e
cpl-1.0 | common | common public licen[sc]e
ipl-1.0 | ibm | ibm public licen[sc]e
cddl | distribution | common development and distribution licen[sc]e
cddl | cddl | cddl
ms-pl | microsoft | microsoft public licen[sc]e
ms-rl | microsoft | microsoft reciprocal licen[sc]e
artistic | artistic | artistic licen[sc]e
psf-2.0 | python | python software foundation licen[sc]e
php-3.01 | php | php licen[sc]e
ruby | ruby | ruby licen[sc]e
openssl | openssl | openssl licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
ncsa | ncsa | ncsa( open source)? licen[sc]e
ncsa | illinois | university of illinois( ncsa)? open source licen[sc]e
unlicense | unlicense | the unlicense
wtfpl | wtfpl | wtfpl
vim | vim | vim licen[sc]e
tcl | tcl | tcl( tk)? licen[sc]e
curl | curl | curl licen[sc]e
osl-3.0 | open | open software licen[sc]e
afl-3.0 | academic | academic free licen[sc]e
qpl-1.0 | q | q public licen[sc]e
sleepycat | sleepycat | sleepycat licen[sc]e
w3c | w3c | w3c( software)?( notice and)? licen[sc]e
eupl | union | european union public licen[sc]e
eupl | eupl | eupl v?1 [12]
cecill | cecill | cecill( [bc])?
mulan | mulan | mulan (psl|permissive software licen[sc]e)
busl-1.1 | business | business source licen[sc]e
sspl-1.0 | sspl | sspl
sspl-1.0 | server | server side public licen[sc]e
elastic-2.0 | elastic | elastic licen[sc]e
commons-clause | clause | commons clause
polyform | polyform | polyform (noncommercial|small business|shield|strict|perimeter)
cc0-1.0 | cc0 | cc0( 1 0)?
cc0-1.0 | zero | (creative commons|cc) zero
pddl | dedication | public domain dedication and licen[sc]e
cc-by-1.0 | cc | cc by 1 0
cc-by-2.0 | cc | cc by 2 [05]
cc-by-3.0 | cc | cc by 3 0
cc-by-4.0 | cc | cc by 4 0
cc-by-sa | cc | cc by sa
cc-by-sa-2.0 | cc | cc by sa 2 [05]
cc-by-sa-3.0 | cc | cc by sa 3 0
cc-by-sa-4.0 | cc | cc by sa 4 0
cc-by-nd | cc | cc by nd
cc-by-nd-4.0 | cc | cc by nd 4 0
cc-by-nc | cc | cc by nc
cc-by-nc-3.0 | cc | cc by nc 3 0
cc-by-nc-4.0 | cc | cc by nc 4 0
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc-sa-3.0 | cc | cc by nc sa 3 0
cc-by-nc-sa-4.0 | cc | cc by nc sa 4 0
cc-by-nc-nd | cc | cc by nc nd
cc-by-nc-nd-3.0 | cc | cc by nc nd 3 0
cc-by-nc-nd-4.0 | cc | cc by nc nd 4 0
cc-by-sa | attribution | attribution share( )?alike
cc-by-nc | attribution | attribution non( )?commercial
cc-by-nd | attribution | attribution no( )?deriv(ative)?s
cc-by-nc-sa | attribution | attribution non( )?commercial share( )?alike
cc-by-nc-nd | attribution | attribution non( )?commercial no( )?deriv(ative)?s
cc-by | attribution | creative commons attribution
cc | commons | creative commons( licen[sc]e)?
ofl-1.1 | font | open font licen[sc]e
odbl | database | open database licen[sc]e
odc-by | data | open data commons attribution licen[sc]e
odc-by | odc | odc by
ogl | government | open government licen[sc]e
cdla | community | community data license agreement
openrail | openrail | (creativeml |bigscience )?openrail( m)?
llama | llama | llama [234]( [0-9])? community licen[sc]e
"""

# Words that only hint at terms of use.
HINT_RULES = """
copyright | copyright | copyright( c| ©)? [12][0-9]{3}( [12][0-9]{3})?
copyright | copyright | copyright (by|holders?|owners?|notice)
copyright | © | © [12][0-9]{3}
copyright | copyrighted | copyrighted (material|work|content)
public-domain | domain | public domain
royalty-free | royalty | royalty free
terms | terms | terms (of (use|service)|and conditions)
terms | eula | eula
terms | agreement | end user licen[sc]e agreement
terms | licensed | licensed under
open-source | source | open source (software|licen[sc]e)
free-software | free | free software foundation
copyleft | copyleft | copyleft
trademark | trademark | registered trademark
trademark | trademarks | registered trademarks
patent | patent | patent pending
"""
