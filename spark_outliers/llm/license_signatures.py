"""What gives a license away: its SPDX ids, its names, and sentences of its text and headers.

Each line of ``NAMES`` and ``SENTENCES`` is a label and a pattern over lower-cased words.  In a
pattern, ``%`` stands for an optional "version" or "v" before a number, and ``*`` for a few words.
"""

NAMES = r"""
0bsd: (?:bsd zero clause|zero clause bsd|free public) license
afl-3.0: academic free license(?: %3 0)?
agpl-1.0: affero general public license %1(?: 0)?
agpl-3.0: (?:gnu )?affero general public license(?: %3(?: 0)?)?
agpl-3.0: agpl v?3(?: 0)?
agpl-3.0: agplv3(?: 0)?
aladdin: aladdin free public license
apache-1.0: apache (?:software )?license %1 0
apache-1.1: apache (?:software )?license %1 1
apache-2.0: apache (?:software )?license %2 0
apache-2.0: apache %2 0 license
apsl-2.0: apple public source license(?: %2 0)?
artistic-1.0: artistic license %1 0
artistic-2.0: artistic license(?: %2 0)?
beerware: beerware license
bittorrent-1.1: bittorrent open source license
blueoak-1.0.0: blue oak model license(?: 1 0 0)?
bsd-2-clause: (?:simplified|2 clause|two clause|freebsd) bsd license
bsd-2-clause: bsd (?:2|two) clause(?: license)?
bsd-3-clause: (?:new|modified|revised|3 clause|three clause) bsd license
bsd-3-clause: bsd (?:3|three) clause(?: license)?
bsd-4-clause: (?:original|old|4 clause|four clause) bsd license
bsd-4-clause: bsd (?:4|four) clause(?: license)?
bsl-1.0: boost software license(?: %1 0)?
busl-1.1: business source license(?: %1 1)?
cc-by-2.0: creative commons attribution 2 0(?: generic)?(?: license)?
cc-by-2.5: creative commons attribution 2 5(?: generic)?(?: license)?
cc-by-3.0: creative commons attribution 3 0(?: unported)?(?: license)?
cc-by-4.0: creative commons attribution 4 0(?: international)?(?: license)?
cc-by-4.0: cc by 4 0
cc-by-3.0: cc by 3 0
cc-by-nc: creative commons attribution non ?commercial(?: license)?
cc-by-nc-3.0: creative commons attribution non ?commercial 3 0(?: unported)?(?: license)?
cc-by-nc-4.0: creative commons attribution non ?commercial 4 0(?: international)?(?: license)?
cc-by-nc-4.0: cc by nc 4 0
cc-by-nc-nd: creative commons attribution non ?commercial no ?deriv(?:ative)?(?:s|works)?(?: license)?
cc-by-nc-nd-4.0: creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0(?: international)?(?: license)?
cc-by-nc-nd-4.0: cc by nc nd 4 0
cc-by-nc-sa: creative commons attribution non ?commercial share ?alike(?: license)?
cc-by-nc-sa-3.0: creative commons attribution non ?commercial share ?alike 3 0(?: unported)?(?: license)?
cc-by-nc-sa-4.0: creative commons attribution non ?commercial share ?alike 4 0(?: international)?(?: license)?
cc-by-nc-sa-4.0: cc by nc sa 4 0
cc-by-nd: creative commons attribution no ?deriv(?:ative)?s(?: license)?
cc-by-nd-4.0: creative commons attribution no ?deriv(?:ative)?s 4 0(?: international)?(?: license)?
cc-by-nd-4.0: cc by nd 4 0
cc-by-sa: creative commons attribution share ?alike(?: license)?
cc-by-sa-3.0: creative commons attribution share ?alike 3 0(?: unported)?(?: license)?
cc-by-sa-3.0: cc by sa 3 0
cc-by-sa-4.0: creative commons attribution share ?alike 4 0(?: international)?(?: license)?
cc-by-sa-4.0: cc by sa 4 0
cc0-1.0: cc0(?: 1 0)?(?: universal)?
cc0-1.0: creative commons zero(?: %1 0)?(?: universal)?
cddl-1.0: cddl(?: %1 0)?
cddl-1.0: common development and distribution license(?: cddl)?(?: %1 0)?
cddl-1.1: common development and distribution license(?: cddl)? %1 1
cecill-2.1: cecill(?: free software)? license(?: agreement)?
cpal-1.0: common public attribution license(?: %1 0)?
cpl-1.0: common public license(?: %1 0)?
ecl-2.0: educational community license(?: %2 0)?
efl-2.0: eiffel forum license(?: %2)?
elastic-2.0: elastic license(?: %2 0)?
epl-1.0: eclipse public license %1 0
epl-2.0: eclipse public license(?: %2 0)?
eupl-1.2: eupl(?: %1 2)?
eupl-1.2: european union public licen[cs]e(?: %1 2)?
gfdl: gnu free documentation license
gfdl-1.2: gnu free documentation license %1 2
gfdl-1.3: gnu free documentation license %1 3
gpl-1.0: gnu general public license %1(?: 0)?
gpl-2.0: gnu general public license (?:as published by the free software foundation )?(?:either )?%2(?: 0)?
gpl-2.0: gpl v?2(?: 0)?
gpl-2.0: gplv2(?: 0)?
gpl-3.0: gnu general public license (?:as published by the free software foundation )?(?:either )?%3(?: 0)?
gpl-3.0: gpl v?3(?: 0)?
gpl-3.0: gplv3(?: 0)?
hpnd: historical permission notice and disclaimer
ijg: independent jpeg group license
imagemagick: imagemagick license
intel: intel open source license
ipa: ipa font license
ipl-1.0: ibm public license(?: %1 0)?
isc: isc license
lgpl: gnu (?:lesser|library) general public license
lgpl-2.0: gnu library general public license (?:as published by the free software foundation )?(?:either )?%2(?: 0)?
lgpl-2.1: gnu lesser general public license (?:as published by the free software foundation )?(?:either )?%2 1
lgpl-2.1: lgpl v?2 1
lgpl-2.1: lgplv2 1
lgpl-3.0: gnu lesser general public license (?:as published by the free software foundation )?(?:either )?%3(?: 0)?
lgpl-3.0: lgpl v?3(?: 0)?
lgpl-3.0: lgplv3(?: 0)?
lppl-1.3c: latex project public license(?: %1 3c?)?
mit-0: mit no attribution(?: license)?
mit: (?:expat|mit x11|x11 mit) license
mpl-1.1: mozilla public license %1 1
mpl-2.0: mozilla public license(?: %2 0)?
mpl-2.0: mpl v?2 0
mpl-2.0: mplv2 0
ms-pl: microsoft public license
ms-rl: microsoft reciprocal license
mulanpsl-2.0: mulan permissive software license(?: %2)?
ncsa: university of illinois ncsa open source license
nposl-3.0: non profit open software license
odbl: open (?:data commons open )?database license
odc-by-1.0: open data commons attribution license
ofl-1.1: sil open font license(?: %1 1)?
openssl: openssl license
osl-3.0: open software license(?: %3 0)?
pddl-1.0: public domain dedication and license
php-3.01: php license(?: %3 01)?
postgresql: postgresql license
psf-2.0: python software foundation license(?: %2)?
public-domain: (?:dedicated to|released into|placed in) the public domain
qpl-1.0: q public license(?: %1 0)?
rpl-1.5: reciprocal public license(?: %1 5)?
ruby: ruby license
sleepycat: sleepycat license
spl-1.0: sun public license(?: %1 0)?
sspl-1.0: server side public license(?: %1)?
unicode: unicode(?: inc)? license agreement
unlicense: the unlicense
upl-1.0: universal permissive license(?: %1 0)?
vim: vim license
w3c: w3c software (?:notice and|and document) license
watcom-1.0: sybase open watcom public license
wtfpl: wtfpl
wtfpl: do what the fuck you want to public license
x11: x11 license
zlib: zlib(?: libpng)? license
zpl-2.1: zope public license(?: %2 1)?
"""

SENTENCES = r"""
0bsd: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
agpl-3.0: if your software can interact with users remotely through a computer network you should also make sure that it provides a way for users to get its source
agpl-3.0: your modified version must prominently offer all users interacting with it remotely through a computer network
apache-1.1: this product includes software developed by the apache software foundation
apache-1.1: products derived from this software may not be called apache
apache-2.0: you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0
apache-2.0: licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0: licensed under (?:the )?apache %2(?: 0)?
apache-2.0: the asf licenses this file to you under the apache license
apache-2.0: each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-2.0: you must cause any modified files to carry prominent notices stating that you changed the files
apsl-2.0: this file contains original code and or modifications of original code as defined in and that are subject to the apple public source license
artistic-1.0: the intent of this document is to state the conditions under which a package may be copied
artistic-2.0: this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed
beerware: if we meet some day and you think this stuff is worth it you can buy me a beer
blueoak-1.0.0: this license gives everyone as much permission to work with this software as possible
bsd: redistributions of source code must retain the above copyright notice
bsd: redistributions in binary form must reproduce the above copyright notice
bsd: use of this source code is governed by a bsd style license
bsd-3-clause: neither the name of *nor the names of its contributors may be used to endorse or promote products derived from this software
bsd-3-clause: the name of the author may not be used to endorse or promote products derived from this software
bsd-3-clause-clear: no express or implied licenses to any party s patent rights are granted by this license
bsd-4-clause: all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsl-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
bsl-1.0: distributed under the boost software license version 1 0 see accompanying file
busl-1.1: the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
cc-by: creativecommons org licenses by [0-9]
cc-by-nc: creativecommons org licenses by nc [0-9]
cc-by-nc-nd: creativecommons org licenses by nc nd [0-9]
cc-by-nc-sa: creativecommons org licenses by nc sa [0-9]
cc-by-nd: creativecommons org licenses by nd [0-9]
cc-by-sa: creativecommons org licenses by sa [0-9]
cc-by-4.0: by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons attribution 4 0 international public license
cc0-1.0: creativecommons org publicdomain zero 1 0
cc0-1.0: the person who associated a work with this deed has dedicated the work to the public domain
cc0-1.0: affirmer hereby overtly fully permanently irrevocably and unconditionally waives
cddl-1.0: the contents of this file are subject to the terms of the common development and distribution license
cddl-1.0: when distributing covered code include this cddl header in each file
cecill-2.1: this software is governed by the cecill license under french law and abiding by the rules of distribution of free software
cpal-1.0: the contents of this file are subject to the common public attribution license
cpl-1.0: the accompanying program is provided under the terms of this common public license
elastic-2.0: you may not provide the software to third parties as a hosted or managed service
epl-1.0: this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
epl-1.0: the accompanying program is provided under the terms of this eclipse public license
epl-2.0: this program and the accompanying materials are made available under the terms of the eclipse public license (?:v ?)?2 0
epl-2.0: this source code may also be made available under the following secondary licenses
eupl-1.2: you may not use this work except in compliance with the licen[cs]e
ftl: portions of this software are copyright *the freetype project
gfdl: permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
gfdl: with no invariant sections no front cover texts and no back cover texts
gpl: this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl: you should have received a copy of the gnu general public license along with this program
gpl-2.0: under the terms of the gnu general public license version 2 as published by the free software foundation
gpl-3.0: the gnu general public license is a free copyleft license for software and other kinds of works
gpl-3.0: to propagate a work means to do anything with it that without permission would make you directly or secondarily liable
hpnd: permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
ijg: this software is based in part on the work of the independent jpeg group
ipl-1.0: the accompanying program is provided under the terms of this ibm public license
isc: permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
json: the software shall be used for good not evil
lgpl: this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
lgpl: you should have received a copy of the gnu (?:lesser|library) general public license along with this (?:library|program)
lgpl-2.1: this license the lesser general public license applies to some specially designated software packages
lgpl-3.0: this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license
libpng-2.0: the png reference library is supplied as is
linux-openib: this software is available to you under a choice of one of two licenses
lppl-1.3c: this work may be distributed and or modified under the conditions of the latex project public license
mit: to deal in the software without restriction
mit: the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit: use of this source code is governed by an mit style license
mpl-1.1: the contents of this file are subject to the mozilla public license version 1 1
mpl-2.0: this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0: if a copy of the mpl was not distributed with this file you can obtain one at
ms-pl: if you bring a patent claim against any contributor over patents that you claim are infringed by the software your patent license from such contributor to the software ends automatically
mulanpsl-2.0: you can use this software according to the terms and conditions of the mulan psl v2
ncsa: to deal with the software without restriction
odbl: this *is made available under the open database license
ofl-1.1: this font software is licensed under the sil open font license
ofl-1.1: the font software may be sold as part of a larger software package but no copy of one or more of the font software typefaces may be sold by itself
openssl: this product includes software developed by the openssl project for use in the openssl toolkit
php-3.01: this product includes php software freely available from
postgresql: permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
proprietary: all rights reserved
proprietary: unauthori[sz]ed copying of this file via any medium is strictly prohibited
proprietary: this software is the confidential and proprietary information of
psf-2.0: psf hereby grants licensee a nonexclusive royalty free world wide license to reproduce analyze test perform and or display publicly
public-domain: this (?:file|code|software|work) is in the public domain
sleepycat: redistributions in any form must be accompanied by information on how to obtain complete source code for the db software
ssleay: this product includes cryptographic software written by eric young
sspl-1.0: if you make the functionality of the program or a modified version available to third parties as a service
unicode: permission is hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files and any associated documentation
unlicense: this is free and unencumbered software released into the public domain
unlicense: anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary
upl-1.0: subject to the condition set forth below permission is hereby granted to any person obtaining a copy of this software
vim: there are no restrictions on distributing unmodified copies of vim
w3c: by obtaining using and or copying this work you the licensee agree that you have read understood and will comply with the following terms and conditions
wtfpl: everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed
wtfpl: you just do what the fuck you want to
x11: except as contained in this notice the name of *shall not be used in advertising or otherwise to promote the sale use or other dealings in this software
zlib: this software is provided as is without any express or implied warranty in no event will the authors be held liable
zlib: altered source versions must be plainly marked as such and must not be misrepresented as being the original software
zpl-2.1: this software is subject to the provisions of the zope public license
"""

SPDX_IDS = """
0BSD AAL AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 Aladdin AML Apache-1.0 Apache-1.1 Apache-2.0 APL-1.0 APSL-1.0 APSL-1.1 APSL-1.2 APSL-2.0
Artistic-1.0 Artistic-1.0-Perl Artistic-1.0-cl8 Artistic-2.0 Beerware BitTorrent-1.0 BitTorrent-1.1 BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent
BSD-2-Clause-Views BSD-3-Clause BSD-3-Clause-Attribution BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-4-Clause BSD-4-Clause-UC BSD-Protection BSD-Source-Code BSL-1.0
BUSL-1.1 bzip2-1.0.6 CAL-1.0 CATOSL-1.1 CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-1.0 CC-BY-NC-2.0 CC-BY-NC-2.5 CC-BY-NC-3.0 CC-BY-NC-4.0
CC-BY-NC-ND-1.0 CC-BY-NC-ND-2.0 CC-BY-NC-ND-2.5 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-1.0 CC-BY-NC-SA-2.0 CC-BY-NC-SA-2.5 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0
CC-BY-ND-1.0 CC-BY-ND-2.0 CC-BY-ND-2.5 CC-BY-ND-3.0 CC-BY-ND-4.0 CC-BY-SA-1.0 CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0 CC-PDDC CC0-1.0 CDDL-1.0 CDDL-1.1
CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0 CECILL-1.0 CECILL-1.1 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C CERN-OHL-P-2.0 CERN-OHL-S-2.0 CERN-OHL-W-2.0
ClArtistic CNRI-Python CPAL-1.0 CPL-1.0 CPOL-1.02 CUA-OPL-1.0 curl ECL-1.0 ECL-2.0 EFL-1.0 EFL-2.0 Elastic-2.0 Entessa EPL-1.0 EPL-2.0 EUDatagrid EUPL-1.0 EUPL-1.1 EUPL-1.2
Fair Frameworx-1.0 FSFAP FSFUL FTL GFDL-1.1 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 gSOAP-1.3b HPND ICU IJG ImageMagick Info-ZIP Intel IPA IPL-1.0 ISC JasPer-2.0 JSON
LGPL-2.0 LGPL-2.1 LGPL-3.0 LGPLLR Libpng libpng-2.0 libtiff LiLiQ-P-1.1 LiLiQ-R-1.1 Linux-OpenIB LPL-1.0 LPL-1.02 LPPL-1.0 LPPL-1.2 LPPL-1.3a LPPL-1.3c MirOS MIT MIT-0 MIT-CMU
MIT-Modern-Variant Motosoto MPL-1.0 MPL-1.1 MPL-2.0 MPL-2.0-no-copyleft-exception MS-PL MS-RL MulanPSL-1.0 MulanPSL-2.0 Multics NASA-1.3 Naumen NCSA NGPL Nokia NPL-1.0 NPL-1.1
NPOSL-3.0 NTP OCLC-2.0 ODbL-1.0 ODC-By-1.0 OFL-1.0 OFL-1.1 OGL-UK-3.0 OGTSL OLDAP-2.8 OpenSSL OSET-PL-2.1 OSL-1.0 OSL-2.0 OSL-2.1 OSL-3.0 PDDL-1.0 PHP-3.0 PHP-3.01
PolyForm-Noncommercial-1.0.0 PolyForm-Small-Business-1.0.0 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 RPL-1.1 RPL-1.5 RPSL-1.0 RSCPL Ruby Sendmail SGI-B-2.0 SimPL-2.0 SISSL Sleepycat
SPL-1.0 SSPL-1.0 TCL UCL-1.0 Unicode-3.0 Unicode-DFS-2015 Unicode-DFS-2016 Unlicense UPL-1.0 Vim VSL-1.0 W3C W3C-20150513 Watcom-1.0 WTFPL X11 Xnet XFree86-1.1 Zend-2.0 Zlib
zlib-acknowledgement ZPL-1.1 ZPL-2.0 ZPL-2.1
""".split()
