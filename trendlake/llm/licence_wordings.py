"""How licences are named and worded, and how lines speak of licences without granting one."""

from __future__ import annotations

#: Names and identifiers by which notices call each licence.
NAMES = {
    "MIT": ["MIT License", "MIT", "Expat License", "MIT/X11 license"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache-2.0", "Apache License 2.0", "Apache 2 license", "Apache Software License", "ASL 2.0"],
    "GPL": ["GNU General Public License", "GNU General Public License, version 3", "GPL-3.0-or-later", "GPL-2.0-only", "GPLv3", "GPLv2", "GNU GPL", "GPL version 2", "GPL"],
    "LGPL": ["GNU Lesser General Public License", "LGPL-2.1-or-later", "LGPL-3.0", "LGPLv3", "LGPL", "GNU LGPL version 2.1", "GNU Library General Public License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "MPL-2.0", "Mozilla Public License", "MPL 2.0", "MPL"],
    "BSD": ["3-clause BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD license", "New BSD License", "Simplified BSD License", "BSD"],
    "ISC": ["ISC License", "ISC", "ISC licence terms"],
    "CC-BY": ["CC BY 4.0", "CC-BY-4.0", "CC BY", "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution license", "CC-BY 3.0"],
    "CC-BY-SA": ["CC BY-SA 4.0", "CC-BY-SA-4.0", "CC BY-SA", "Creative Commons Attribution-ShareAlike 4.0 International License", "Creative Commons Attribution-ShareAlike license", "CC-BY-SA 3.0"],
    "CC-BY-NC": ["CC BY-NC 4.0", "CC-BY-NC-4.0", "CC BY-NC", "Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons Attribution-NonCommercial license", "CC-BY-NC 3.0"],
}

#: Sentences that put a work under the licence named at the %.
GRANTS = [
    "Released under the %.",
    "Licensed under %.",
    "Licensed under the %, see LICENSE for details.",
    "This work is licensed under the %.",
    "This project is distributed under the terms of the %.",
    "This software is available under the % or any later version.",
    "The code is free software under %.",
    "SPDX-License-Identifier: %",
    "License: %",
    "Text and images are published under a %.",
    "You may use, copy and share this file under the %.",
]

#: Sentences of the licences themselves and of the headers they recommend.
CLAUSES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
        "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE",
        "https://opensource.org/licenses/MIT",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "See the License for the specific language governing permissions and limitations under the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>.",
        "https://www.gnu.org/licenses/gpl-3.0.html",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
        "You should have received a copy of the GNU Lesser General Public License along with this library",
        "https://www.gnu.org/licenses/lgpl-3.0.html",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "This Source Code Form is \"Incompatible With Secondary Licenses\", as defined by the Mozilla Public License, v. 2.0.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE",
        "IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES",
    ],
    "CC-BY": [
        "https://creativecommons.org/licenses/by/4.0/",
        "You are free to share and adapt this material for any purpose, even commercially, as long as you give appropriate credit.",
    ],
    "CC-BY-SA": [
        "https://creativecommons.org/licenses/by-sa/4.0/",
        "If you remix, transform, or build upon the material, you must distribute your contributions under the same license as the original.",
    ],
    "CC-BY-NC": [
        "https://creativecommons.org/licenses/by-nc/4.0/",
        "You may share and adapt this material with credit, but you may not use the material for commercial purposes.",
    ],
}

#: Things called a licence, permission or warranty that put no text or software under terms.
OTHER_PERMITS = ["driving licence", "fishing license", "liquor license", "television licence", "software license", "building permission", "warranty", "copyright", "marriage license", "enterprise license"]

#: Sentences about the thing named at the %.
MENTIONS = [
    "You need a % before you can start.",
    "Her % was revoked last spring.",
    "The % costs forty a year and has to be renewed.",
    "They asked the council about the %.",
    "How long does a % last?",
]

#: Sentences that name a licence, or share a name with one, and grant nothing.
NAMED_ONLY = [
    "She studied physics at MIT before moving to Geneva.",
    "Researchers at MIT published a new study.",
    "The Apache web server writes its logs to this folder.",
    "An Apache helicopter flew over the valley.",
    "BSD sockets are the usual interface for network programs.",
    "The GPL was written in 1989 and revised twice.",
    "Lawyers disagree about what the GPL means for plugins.",
    "Which license should I choose, MIT or GPL?",
    "We compared the MIT license with the Apache license in class.",
    "Mozilla released a new version of its browser.",
    "Creative Commons is an organisation founded in 2001.",
    "All rights reserved.",
    "Copyright 2020 by the authors.",
    "No part of this book may be reproduced without permission of the publisher.",
    "The court ruled that the license had been broken.",
    "The company changed its license and many users left.",
]
