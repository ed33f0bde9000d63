"""Notices by which texts name their licence, by licence family."""

TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc0": [
        "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0.",
        "This work is dedicated to the public domain.",
    ],
    "reserved": [
        "All rights reserved.",
        "Copyright 2020 the authors. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
}

#: Word pairs after which a notice names its licence, and the words that name each family there.
GRANTS = ["licensed under", "released under", "distributed under", "terms of", "license identifier"]
NAMES = {
    "apache": ["apache"], "mit": ["mit"], "bsd": ["bsd"], "gpl": ["gnu", "gpl"], "lgpl": ["lesser", "lgpl"], "mpl": ["mozilla", "mpl"],
    "cc-by": ["cc", "commons"], "cc-by-sa": ["sa", "sharealike"], "cc-by-nc": ["nc", "noncommercial"],
}

#: Sentences with licence words that grant nothing under a known licence; {} takes an invented name.
UNKNOWN = [
    "Licensed under the {} License, version 7.", "Licensed under the {} License, Version 2.0.", "This work is licensed under the terms of the {} agreement.", "Released under the {} licence.",
    "Distributed under the {} Source License.", "Use is subject to the {} terms and conditions.",
]
NONE = [
    "He lost his driving license last week.", "The version was released in the spring.", "They asked for permission to use the hall.",
    "The public library is free of charge for any person.", "A general of the army spoke in public.", "The fishing license costs four pounds.",
    "She works under the terms of her contract.", "All people have rights.", "The author had a copy of the work.", "Software is a part of it.",
]
