from spokewise.cli import main

raise SystemExit(main())
