"""Wording of licence notices, in lower-case words, and the phrase each one must contain."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    phrase: str  # part of the notice; without it the notice does not count
    notice: str


# Names that are always reported, with the sentence that usually grants the licence.
NAMED = [
    Template("gpl", "gnu general public license", """
        this program is free software you can redistribute it and or modify it under the terms of the gnu general
        public license as published by the free software foundation"""),
    Template("apache", "apache license", "licensed under the apache license version 2 0"),
    Template("cc-by", "cc by", "this work is licensed under cc by 4 0"),
    Template("mit", "mit license", "licensed under the mit license"),
]

# Notices of single versions, and whole texts of short licences.
NOTICES = [
    Template("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    Template("bsd", "source and binary forms", """
        redistribution and use in source and binary forms with or without modification are permitted provided that the
        following conditions are met 1 redistributions of source code must retain the above copyright notice this list
        of conditions and the following disclaimer 2 redistributions in binary form must reproduce the above copyright
        notice this list of conditions and the following disclaimer in the documentation and or other materials
        provided with the distribution"""),
    Template("cc-by-nc", "cc by nc", "this work is licensed under cc by nc 4 0"),
    Template("cc-by-nd", "cc by nd", "this work is licensed under cc by nd 4 0"),
    Template("cc-by-sa", "cc by sa", "this work is licensed under cc by sa 4 0"),
    Template("cc0", "waived all copyright", """
        to the extent possible under law the author has waived all copyright and related or neighboring rights to this
        work"""),
    Template("isc", "copy modify and or distribute this software for any purpose", """
        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies"""),
    Template("lgpl", "gnu lesser general public license", """
        this library is free software you can redistribute it and or modify it under the terms of the gnu lesser
        general public license as published by the free software foundation"""),
    Template("mit-text", "associated documentation files", """
        permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the
        rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
        persons to whom the software is furnished to do so subject to the following conditions the above copyright
        notice and this permission notice shall be included in all copies or substantial portions of the software"""),
    Template("mpl-2.0", "mozilla public license", """
        this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not
        distributed with this file you can obtain one at"""),
    Template("unlicense", "unencumbered software", """
        this is free and unencumbered software released into the public domain anyone is free to copy modify publish use
        compile sell or distribute this software either in source code form or as a compiled binary for any purpose
        commercial or non commercial and by any means"""),
    Template("zlib", "provided as is without any express or implied warranty", """
        this software is provided as is without any express or implied warranty in no event will the authors be held
        liable for any damages arising from the use of this software"""),
]

# Words too common in any text to tell a licence; phrases keep theirs.
COMMON = set("""
    0 1 2 4 a all and any anyone appear are as at be by can charge code do either extent file following for form from
    free has have held if in including is it law list means met no not notice of one or other out person persons
    possible was will with without work you the this that to under use used v whom above so subject terms""".split())
