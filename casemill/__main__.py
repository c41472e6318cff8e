from casemill.cli import main

main()
