import sys

from searchcredit.cli import main

sys.exit(main())
