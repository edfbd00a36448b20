from crosswind.cli import main

main()
