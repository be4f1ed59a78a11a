"""Jobs: each public function builds one lazy DataFrame plan."""
