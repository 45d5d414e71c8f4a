import sys

from checklake.cli import main

sys.exit(main())
